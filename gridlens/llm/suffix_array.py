"""Per-shard suffix array, longest common prefix (LCP) array and window lookup by binary search."""

import numpy as np

from gridlens.llm.arrays import ODD_MULTIPLIER, sliding_uint64_view, sort_with_order

LANE_LENGTH = 64
QUERIES_PER_BATCH = 1 << 14
QUERIES_PER_PIVOT = 16
# Minimum number of prefilter buckets per window, which keeps the false positive rate low.
PREFILTER_CELLS = 8


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order. Symbols must be non-negative.

    Uses prefix doubling from Larsson and Sadakane, "Faster Suffix Sorting" (2007): suffixes that
    share their first ``depth`` symbols form a group, which is split by the rank ``depth`` symbols
    later. Each round doubles the depth and sorts only the groups that still contain ties.
    """
    size = len(symbols)
    keys, depth = _pack_leading_symbols(symbols)
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    suffixes = slots = np.arange(size, dtype=np.int32)
    while len(slots):
        keys, order = sort_with_order(keys)
        suffix_array[slots] = suffixes = suffixes.take(order)
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_ranks = np.maximum.accumulate(slots * is_boundary[:-1]) + 1
        ranks[suffixes] = group_ranks
        tied_idx = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots = slots.take(tied_idx)
        suffixes = suffixes.take(tied_idx)
        keys = group_ranks.take(tied_idx) * np.int64(size + 1) + ranks[depth:].take(
            suffixes
        )
        depth *= 2
    return suffix_array


def _pack_leading_symbols(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into a sort key; return the keys and symbols per key."""
    size = len(symbols)
    codes = np.cumsum(np.bincount(symbols, minlength=1) > 0)
    digits = codes.take(symbols)
    base = int(codes[-1]) + 1
    depth = 1
    keys = digits.copy()
    while depth < size and base ** (depth + 1) << size.bit_length() < 1 << 63:
        keys *= base
        keys[:-depth] += digits[depth:]
        depth += 1
    return keys, depth


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each sorted suffix's common prefix length with its predecessor, up to ``limit`` bytes.

    The data is treated as zero-padded. Kasai et al. (2001) scan the suffixes in text order, where
    the LCP drops by at most one per step. This version is vectorized to scan many segments (lanes)
    of the text at once.
    """
    size = len(data)
    words = sliding_uint64_view(data, limit + LANE_LENGTH)
    lane_starts = np.arange(0, size, LANE_LENGTH)
    predecessors = np.full(len(lane_starts) * LANE_LENGTH, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    # Transpose to one row per step, so each step reads and writes contiguous memory.
    predecessors = predecessors.reshape(-1, LANE_LENGTH).T.copy()
    lcp = np.empty(predecessors.shape, np.min_scalar_type(limit))
    lane_lcp = np.zeros(len(lane_starts), np.int64)
    for step in range(min(LANE_LENGTH, size)):
        pos = lane_starts + step
        prev_pos = predecessors[step]
        lane_lcp = np.maximum(lane_lcp - 1, 0)
        n_matched = _common_prefix_bytes(
            words[pos + lane_lcp], words[prev_pos + lane_lcp]
        )
        lane_lcp += n_matched
        active_lanes = np.flatnonzero((n_matched == 8) & (lane_lcp < limit))
        while len(active_lanes):
            offsets = lane_lcp[active_lanes]
            n_matched = _common_prefix_bytes(
                words[pos[active_lanes] + offsets],
                words[prev_pos[active_lanes] + offsets],
            )
            lane_lcp[active_lanes] = offsets = offsets + n_matched
            active_lanes = active_lanes[(n_matched == 8) & (offsets < limit)]
        lcp[step] = lane_lcp = np.minimum(lane_lcp, limit)
    return lcp.T.ravel().take(suffix_array)


def _common_prefix_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching leading bytes in each pair of 8-byte words."""
    diff_bits = left ^ right
    return np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3


class WindowIndex:
    """Assigns ids to a shard's distinct ``length``-byte windows, for lookups from other shards."""

    def __init__(self, data: np.ndarray, length: int):
        self._data, self._length = data, length
        self._order = build_suffix_array(data)
        self._windows = self._windows_of(data)
        self.numbers = np.empty(len(data), np.int64)
        self.numbers[self._order] = np.cumsum(
            build_lcp_array(data, self._order, length) < length
        )

    def find(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Look up the windows of ``data`` at ``starts``; return their ids, or -1 if not found."""
        windows = self._windows_of(data)
        window_ids = np.full(len(starts), -1)
        candidate_idx = np.flatnonzero(self._may_hold(data, starts))
        for offset in range(0, len(candidate_idx), QUERIES_PER_BATCH):
            batch_idx = candidate_idx[offset : offset + QUERIES_PER_BATCH]
            window_ids[batch_idx] = self._find_some(
                windows[starts[batch_idx]], starts[batch_idx]
            )
        return window_ids

    def _may_hold(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Apply a hash prefilter to rule out most misses, which are the most expensive searches."""
        n_bits = (PREFILTER_CELLS * len(self._data) + 1).bit_length()
        prefilter = np.zeros(1 << n_bits, bool)
        prefilter[self._cells_of(self._data, n_bits)] = True
        return prefilter.take(self._cells_of(data, n_bits).take(starts))

    def _cells_of(self, data: np.ndarray, n_bits: int) -> np.ndarray:
        """Hash each window's leading and trailing bytes to a prefilter bucket."""
        words = sliding_uint64_view(data, self._length) << max(0, 64 - 8 * self._length)
        buckets = words[: len(data)] * ODD_MULTIPLIER
        buckets += words[max(0, self._length - 8) :][: len(data)]
        buckets *= ODD_MULTIPLIER
        buckets >>= 64 - n_bits
        return buckets.view(np.int64)

    def _find_some(self, queries: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Look up a batch of windows. A copied passage is contiguous in both shards, so a pivot's
        position predicts those of the next windows. Only mismatches need their own search.
        """
        pivots = slice(None, None, QUERIES_PER_PIVOT)
        shifts = np.repeat(
            self._search(queries[pivots]) - starts[pivots], QUERIES_PER_PIVOT
        )
        positions = (starts + shifts[: len(starts)]).clip(0, len(self._order) - 1)
        miss_idx = np.flatnonzero(self._windows[positions] != queries)
        positions[miss_idx] = self._search(queries[miss_idx])
        window_ids = self.numbers[positions]
        window_ids[
            miss_idx[self._windows[positions[miss_idx]] != queries[miss_idx]]
        ] = -1
        return window_ids

    def _search(self, queries: np.ndarray) -> np.ndarray:
        slots = np.searchsorted(self._windows, queries, sorter=self._order)
        return self._order.take(slots, mode="clip")

    def _windows_of(self, data: np.ndarray) -> np.ndarray:
        padded = np.pad(data, (0, self._length))
        return np.ndarray(len(data), f"S{self._length}", padded, strides=1)
