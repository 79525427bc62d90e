"""A word-level FM-index for a single shard (Ferragina and Manzini, 2000).

All operations are vectorized, so phrases are searched in a single batch.
"""

import numpy as np

from gridlens.llm.arrays import sizes_to_offsets, expand_ranges
from gridlens.llm.suffix_array import build_suffix_array

# Padding value for the shorter phrases in a batch.
NO_SYMBOL = -1


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - self._ones_before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_index = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level's zero or one partition, where zeros come first."""
        n_ones = self.rank(positions)
        return np.where(bits, self.n_zeros + n_ones, positions - n_ones)


class WaveletTree:
    """A wavelet tree that stores all nodes of a level in one bit vector.

    Branching on the least significant bit first puts the leaves in symbol order. Ranks therefore
    already include the count of all smaller symbols, as backward search requires.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each symbol's count before its position plus the count of all smaller symbols."""
        for level, bits in enumerate(self._levels):
            positions = bits.descend(positions, symbols & (1 << level) != 0)
        return positions

    def own_sorted_rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the ``sorted_rank`` of the symbol stored at each position."""
        for bits in self._levels:
            positions = bits.descend(positions, bits.at(positions))
        return positions


class FMIndex:
    """A phrase index over positive symbols, with positions sampled every ``sample_step``."""

    def __init__(self, symbols: np.ndarray, sample_step: int = 16):
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(terminated)
        is_sampled = suffix_array % sample_step == 0
        self._size = len(suffix_array)
        self._greatest = terminated.max()
        self._preceding = WaveletTree(terminated[suffix_array - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def occurrences(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index (row of ``phrases``) and start position of every match."""
        phrase_ids, start_rows, end_rows = self._backward_search(phrases)
        counts = end_rows - start_rows
        return np.repeat(phrase_ids, counts), self._locate(
            expand_ranges(start_rows, counts)
        )

    def _backward_search(
        self, phrases: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        active_ids = np.flatnonzero((phrases <= self._greatest).all(axis=1))
        ranges = np.repeat([[0], [self._size]], len(active_ids), axis=1)
        for column in phrases.T[::-1]:
            symbols = column[active_ids]
            ranges = np.where(
                symbols == NO_SYMBOL,
                ranges,
                self._preceding.sorted_rank(symbols, ranges),
            )
            has_match = ranges[0] < ranges[1]
            active_ids = active_ids[has_match]
            ranges = ranges[:, has_match]
        return active_ids, ranges[0], ranges[1]

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve rows to text positions by following the LF mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.own_sorted_rank(rows[~is_sampled])
            steps += 1
        return positions
