"""Exact substring deduplication across documents, using per-shard suffix arrays.

A *window* is a substring of the minimum length within one document. A shard's suffix array and LCP
array identify its local duplicate windows. To find duplicates across shards, passages are shuffled
to another shard, where their windows are looked up by binary search in its suffix array.

An all-to-all comparison would be quadratic, so all occurrences of a window are routed to one
*owner* shard. The owner is determined by the window's *anchor* (minimizer), the smallest hash among
its half-length substrings. Adjacent windows share anchors, so few lookups are needed, and text
whose anchor is unique to its shard is not shuffled. For a hot anchor, found in very many shards,
owners are assigned per window. Hashes are used only for routing; equality is checked on the bytes.
"""

from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.llm import arrays
from gridlens.llm.columns import null_to_empty
from gridlens.llm.shards import (
    MAX_VALUE,
    QUESTIONS,
    Fingerprints,
    Shards,
    Aggregator,
    aggregate_requests,
)
from gridlens.llm.suffix_array import WindowIndex
from gridlens.storage.scratch import materialize

SPANS = "array<struct<start: bigint, stop: bigint>>"
RESULT = f"doc_id bigint, n_bytes bigint, removed {SPANS}, kept binary"
PASSAGES = "shard int, origin int, start bigint, doc_id bigint, text binary"
# A window is a duplicate if the weights of the spans covering its start sum to more than zero.
VERDICTS = "shard int, start bigint, stop bigint, weight bigint"

# Sentinels returned instead of an owner when a fingerprint is in only one shard, or in too many.
UNSHARED, CROWDED = -1, -2
MAX_SHARDS_PER_ANCHOR = 64
# Bit width of the saturating count of shards that contain a fingerprint.
COUNT_BITS = 16
MAX_COUNTED = (1 << COUNT_BITS) - 1
# Split passages at one in this many anchors, so near-duplicates yield mostly identical passages.
ANCHORS_PER_PASSAGE = 32
# Batch size for hashing windows, small enough for the hashes to stay in the CPU cache.
WINDOWS_AT_ONCE = 1 << 15


def remove_repeated_substrings(
    documents: DataFrame, min_bytes: int = 50, shard_bytes: int = 900_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``removed`` UTF-8 byte spans and ``kept`` bytes for each row.

    A byte is removed if it lies in a substring of ``min_bytes`` that also occurs in a document with
    a smaller id. Substrings are matched on the original input and never cross documents. A span may
    end inside a character; use ``make_valid_utf8`` to convert the kept bytes back to text.

    Null text is treated as empty. Rows with the same id count as one document and are not
    deduplicated against each other. Rows with a null id are excluded from matching and returned
    intact. Other columns are ignored, and empty input returns no rows.

    A task needs about 100 bytes of memory per byte of ``shard_bytes`` or of its longest document.
    """
    if min_bytes < 3:
        raise ValueError("Repeats must be at least three bytes long.")
    shards = Shards(documents, shard_bytes)
    passages_df = materialize(_route_passages(shards, min_bytes))

    # A routed passage is assumed to be a duplicate unless its owner marks it as a first occurrence.
    # So only the earliest document's copies need to be shuffled; Spark drops the rest map-side.
    doc_rank = F.rank().over(Window.partitionBy("text").orderBy("doc_id"))
    earliest_df = (
        passages_df.withColumn("place", doc_rank).filter("place = 1").drop("place")
    )
    assumed_dups_df = passages_df.select(
        F.col("origin").alias("shard"),
        "start",
        (F.col("start") + F.length("text") - min_bytes + 1).alias("stop"),
        F.lit(1).cast("bigint").alias("weight"),
    )
    spans_df = shards.map_with(earliest_df, partial(_merge, min_bytes), VERDICTS)
    deduped_df = shards.map_with(
        spans_df.unionByName(assumed_dups_df), partial(_cut, min_bytes), RESULT
    )

    text = null_to_empty("text").cast("binary")
    null_id_df = documents.filter(F.col("doc_id").isNull())
    return deduped_df.union(
        null_id_df.select("doc_id", F.length(text), F.array().cast(SPANS), text)
    )


class _TextWindows:
    """Concatenated document texts, with the start offset and document id of every window."""

    def __init__(self, rows: pa.Table, length: int):
        self.length = length
        self.data, self.bounds = arrays.flatten_binary(rows["text"])
        self._ids, sizes = rows["doc_id"].to_numpy(), np.diff(self.bounds)
        self._n_windows = (sizes - length + 1).clip(min=0)
        tail_sizes = sizes - self._n_windows
        self._is_start = np.ones(len(self.data), bool)
        self._is_start[
            arrays.expand_ranges(self.bounds[1:] - tail_sizes, tail_sizes)
        ] = False

    @cached_property
    def starts(self) -> np.ndarray:
        return np.flatnonzero(self._is_start)

    @cached_property
    def doc_ids(self) -> np.ndarray:
        return np.repeat(self._ids, self._n_windows)

    def hashes(self, starts: np.ndarray) -> np.ndarray:
        """Hash the window at each start offset."""
        return _hash_windows(self.data, starts, self.length)

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets of the runs of windows that share an anchor, and each run's anchor."""
        width = (self.length - 1) // 2
        n_candidates = self.length - width + 1
        anchors = [np.empty(0, np.uint64)]
        sizes = [np.empty(0, np.int64)]
        for start in range(0, len(self.data) - self.length + 1, WINDOWS_AT_ONCE):
            chunk = self.data[start : start + WINDOWS_AT_ONCE + self.length - 1]
            minima = _hash_windows(chunk, slice(len(chunk) - width + 1), width)
            n_covered = 1
            while n_covered < n_candidates:
                step = min(n_covered, n_candidates - n_covered)
                minima = np.minimum(minima[:-step], minima[step:])
                n_covered = n_covered + step
            minima = minima[self._is_start[start : start + len(minima)]]
            runs = arrays.run_bounds(minima)
            anchors.append(minima[runs[:-1]])
            sizes.append(np.diff(runs))
        anchors = np.concatenate(anchors)
        runs = arrays.run_bounds(anchors)
        return arrays.sizes_to_offsets(np.concatenate(sizes))[runs], arrays.mix_hash64(
            anchors[runs[:-1]]
        )

    def bids(self, selection: np.ndarray) -> np.ndarray:
        """Return each selected window's priority; the shard with the lowest value becomes the owner.
        Hashing the document id spreads owners evenly but routes a whole copied passage together.
        """
        priorities = (arrays.mix_hash64(self._ids) & MAX_VALUE).astype(np.int16)
        return np.repeat(priorities, self._n_windows)[selection]


def _hash_windows(
    data: np.ndarray, starts: np.ndarray | slice, width: int
) -> np.ndarray:
    """Hash the ``width`` bytes at each start offset."""
    words = arrays.sliding_uint64_view(data, width)
    hashes = arrays.mix_hash64(words[starts] << max(0, 64 - 8 * width))
    for offset in range(8, width, 8):
        hashes ^= words[min(offset, width - 8) :][starts]
        hashes = arrays.mix_hash64(hashes)
    return hashes


def _route_passages(shards: Shards, length: int) -> DataFrame:
    """Return the passages whose windows another shard owns, with that owner in ``shard``."""
    routing = shards.routing(bytes_per_fingerprint=length / 4)

    def request_anchor_owners(shard: int, rows: pa.Table) -> pa.Table:
        windows = _TextWindows(rows, length)
        runs, anchors = windows.anchors()
        return Fingerprints(anchors, routing).ask(
            shard, windows.bids(runs[:-1]), np.minimum
        )

    def resolve_anchors(windows: _TextWindows, responses: pa.Table) -> tuple:
        runs, anchors = windows.anchors()
        owners = np.repeat(
            Fingerprints(anchors, routing).read(responses), np.diff(runs)
        )
        chunk_ids = np.repeat(
            np.cumsum(anchors % ANCHORS_PER_PASSAGE == 0), np.diff(runs)
        )
        hot_fingerprints = Fingerprints(
            windows.hashes(windows.starts[owners == CROWDED]), routing
        )
        return owners, chunk_ids, hot_fingerprints

    def request_window_owners(
        shard: int, rows: pa.Table, responses: pa.Table
    ) -> pa.Table:
        windows = _TextWindows(rows, length)
        owners, _, hot_fingerprints = resolve_anchors(windows, responses)
        return hot_fingerprints.ask(shard, windows.bids(owners == CROWDED), np.minimum)

    def emit_passages(shard: int, rows: pa.Table, responses: pa.Table) -> pa.Table:
        windows = _TextWindows(rows, length)
        is_anchor = responses["on_anchors"].to_numpy()
        owners, chunk_ids, hot_fingerprints = resolve_anchors(
            windows, responses.filter(is_anchor)
        )
        owners[owners == CROWDED] = hot_fingerprints.read(responses.filter(~is_anchor))
        return _extract_passages(shard, windows, owners, chunk_ids)

    anchor_agg = _build_owner_aggregator(MAX_SHARDS_PER_ANCHOR)
    window_agg = _build_owner_aggregator(MAX_COUNTED)
    anchor_owners_df = aggregate_requests(
        shards.map(request_anchor_owners, QUESTIONS), anchor_agg, routing
    )
    window_owners_df = aggregate_requests(
        shards.map_with(anchor_owners_df, request_window_owners, QUESTIONS),
        window_agg,
        routing,
    )
    responses_df = anchor_owners_df.withColumn("on_anchors", F.lit(True)).union(
        window_owners_df.withColumn("on_anchors", F.lit(False))
    )
    return shards.map_with(responses_df, emit_passages, PASSAGES)


def _build_owner_aggregator(max_shards: int) -> Aggregator:
    """Build an owner aggregator whose state packs the minimum priority, its shard and a shard count."""

    def init_states(priorities: np.ndarray, shards: np.ndarray) -> np.ndarray:
        return (priorities << 32 | shards) << COUNT_BITS | 1

    def merge_states(states: np.ndarray, runs: np.ndarray) -> np.ndarray:
        n_shards = np.add.reduceat(states & MAX_COUNTED, runs[:-1]).clip(
            max=MAX_COUNTED
        )
        return np.minimum.reduceat(states, runs[:-1]) & ~MAX_COUNTED | n_shards

    def select_owners(states: np.ndarray) -> np.ndarray:
        n_shards = states & MAX_COUNTED
        owners = states >> COUNT_BITS & 0xFFFFFFFF
        return np.select(
            [n_shards == 1, n_shards > max_shards], [UNSHARED, CROWDED], owners
        )

    return Aggregator(init_states, merge_states, select_owners)


def _extract_passages(
    shard: int, windows: _TextWindows, owners: np.ndarray, chunk_ids: np.ndarray
) -> pa.Table:
    outgoing_idx = np.flatnonzero((owners != UNSHARED) & (owners != shard))
    starts = windows.starts[outgoing_idx]
    runs = arrays.run_bounds(
        starts - np.arange(len(starts)), owners[outgoing_idx], chunk_ids[outgoing_idx]
    )
    first_idx = outgoing_idx[runs[:-1]]
    sizes = np.diff(runs) + windows.length - 1
    content = windows.data[arrays.expand_ranges(windows.starts[first_idx], sizes)]
    return pa.table(
        {
            "shard": owners[first_idx],
            "origin": np.full(len(first_idx), shard, np.int32),
            "start": windows.starts[first_idx],
            "doc_id": windows.doc_ids[first_idx],
            "text": arrays.binary_array(content, arrays.sizes_to_offsets(sizes)),
        }
    )


def _merge(length: int, shard: int, rows: pa.Table, passages: pa.Table) -> pa.Table:
    """Emit spans weighted +1 for local duplicate windows and -1 for remote first occurrences."""
    local = _TextWindows(rows, length)
    remote = _TextWindows(passages, length)
    index = WindowIndex(local.data, length)
    local_ids = index.numbers[local.starts]
    remote_ids = index.find(remote.data, remote.starts)
    is_unmatched = remote_ids < 0
    remote_ids[is_unmatched] = (
        len(local.data)
        + 1
        + _number_unmatched_windows(remote, remote.starts[is_unmatched])
    )

    min_doc_ids = np.full(
        max(len(local.data), remote_ids.max(initial=0)) + 1, np.iinfo(np.int64).max
    )
    np.minimum.at(min_doc_ids, local_ids, local.doc_ids)
    np.minimum.at(min_doc_ids, remote_ids, remote.doc_ids)

    duplicate_spans = _stretches(local.starts[min_doc_ids[local_ids] < local.doc_ids])
    starts, stops = _stretches(remote.starts[min_doc_ids[remote_ids] == remote.doc_ids])
    passage_idx = np.searchsorted(remote.bounds, starts, "right") - 1
    shift = passages["start"].to_numpy()[passage_idx] - remote.bounds[passage_idx]
    retractions = _build_span_table(
        passages["origin"].to_numpy()[passage_idx], starts + shift, stops + shift, -1
    )
    return pa.concat_tables(
        [_build_span_table(shard, *duplicate_spans, 1), retractions]
    )


def _number_unmatched_windows(windows: _TextWindows, starts: np.ndarray) -> np.ndarray:
    """Assign ids to windows missing from the owner shard, which may still duplicate each other.

    They are indexed separately. A window with a unique hash has no duplicate and is not indexed.
    """
    # Truncate the hashes to leave room for their index in the sort key, which sorts fastest.
    hashes = windows.hashes(starts) >> len(starts).bit_length() + 1
    hashes, order = arrays.sort_with_order(hashes.view(np.int64))
    hash_counts = np.diff(arrays.run_bounds(hashes))
    candidate_idx = np.sort(order[np.repeat(hash_counts > 1, hash_counts)])

    window_ids = np.arange(len(starts))
    starts = starts[candidate_idx]
    covered_idx = np.flatnonzero(
        arrays.coverage_mask(starts, starts + windows.length, len(windows.data))
    )
    index = WindowIndex(windows.data[covered_idx], windows.length)
    window_ids[candidate_idx] = (
        len(window_ids) + index.numbers[np.searchsorted(covered_idx, starts)]
    )
    return window_ids


def _stretches(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive stops of the contiguous ranges in ascending positions."""
    runs = arrays.run_bounds(positions - np.arange(len(positions)))
    return positions[runs[:-1]], positions[runs[1:] - 1] + 1


def _build_span_table(
    shard, starts: np.ndarray, stops: np.ndarray, weight: int
) -> pa.Table:
    shards = np.full(len(starts), shard, np.int32)
    weights = np.full(len(starts), weight)
    return pa.table(
        {"shard": shards, "start": starts, "stop": stops, "weight": weights}
    )


def _cut(length: int, shard: int, rows: pa.Table, verdicts: pa.Table) -> pa.Table:
    data, bounds = arrays.flatten_binary(rows["text"])
    starts, stops, weights = (
        verdicts[name].to_numpy() for name in ("start", "stop", "weight")
    )
    duplicate_starts = np.flatnonzero(
        arrays.coverage_mask(starts, stops, len(data), weights)
    )
    gaps_before = np.cumsum(np.diff(duplicate_starts, prepend=0) > length)
    runs = arrays.run_bounds(
        gaps_before, np.searchsorted(bounds, duplicate_starts, "right")
    )
    starts = duplicate_starts[runs[:-1]]
    stops = duplicate_starts[runs[1:] - 1] + length
    removed_before = arrays.sizes_to_offsets(stops - starts)[
        np.searchsorted(starts, bounds)
    ]
    deduped_bytes = data[~arrays.coverage_mask(starts, stops, len(data))]
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": np.diff(bounds),
            "removed": arrays.spans_per_text(starts, stops, bounds),
            "kept": arrays.binary_array(deduped_bytes, bounds - removed_before),
        }
    )
