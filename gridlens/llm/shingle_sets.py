"""Task-side logic for the Jaccard join: shingling, prefix selection and block comparison."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from gridlens.llm import arrays
from gridlens.llm.shards import Fingerprints, Routing, Aggregator

# ``tokens`` holds the shingles that also occur in other documents, by ascending document frequency.
# The first ``n_prefix`` form the prefix, and the first ``n_rare`` of those are rare. A set with too
# few shared shingles to reach the threshold has only ``doc_id`` and ``size`` populated.
SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "tokens": pa.list_(pa.int64()),
        "matches": pa.int32(),
        "n_prefix": pa.int32(),
        "n_rare": pa.int32(),
    }
)
LINKS_SCHEMA = "doc_id bigint, linked_to bigint, n_links bigint"

MAX_MATCHES = 8
# Shuffling and comparing this many tokens costs about as much as one matched pair of postings.
TOKENS_PER_POSTING = 16
BITSET_WORDS_PER_BATCH = 1 << 20
# Sums each shingle's document frequency across all shards.
FREQUENCY_AGGREGATOR = Aggregator(
    start=lambda counts, _: counts,
    merge=lambda counts, runs: np.add.reduceat(counts, runs[:-1]),
    finish=lambda totals: totals.clip(max=np.iinfo(np.int32).max),
)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's word shingles."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    hashes = word_hashes
    for offset in range(1, min(width, len(word_hashes))):
        hashes = hashes[:-1] * arrays.ODD_MULTIPLIER + word_hashes[offset:]
    hashes.sort()
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


class ShardSets:
    """The shingle sets of a shard's documents, one per ``doc_id``."""

    def __init__(self, documents: pa.Table, width: int, routing: Routing):
        documents = documents.take(
            arrays.run_bounds(documents["doc_id"].to_numpy())[:-1]
        )
        self._doc_ids = documents["doc_id"].to_pylist()
        self._sets = [
            shingle_set(text, width) for text in documents["text"].to_pylist()
        ]
        self._bounds = arrays.sizes_to_offsets([len(hashes) for hashes in self._sets])
        self._fingerprints = Fingerprints(np.concatenate(self._sets), routing)

    def count(self, shard: int) -> pa.Table:
        """Build aggregation requests with each shingle's document frequency in this shard."""
        return self._fingerprints.ask(
            shard, np.ones(self._bounds[-1], np.int32), np.add
        )

    def with_prefixes(
        self, responses: pa.Table, threshold: Fraction, max_rare: int
    ) -> pa.Table:
        """Build a ``SETS_SCHEMA`` table from the corpus-wide document frequency of each shingle."""
        frequencies = np.split(self._fingerprints.read(responses), self._bounds[1:-1])
        rows = [
            {
                "doc_id": doc_id,
                "size": len(hashes),
                **_build_prefix(hashes, freqs, threshold, max_rare),
            }
            for doc_id, hashes, freqs in zip(self._doc_ids, self._sets, frequencies)
        ]
        return pa.Table.from_pylist(rows, SETS_SCHEMA)


def _build_prefix(
    hashes: np.ndarray, frequencies: np.ndarray, threshold: Fraction, max_rare: int
) -> dict:
    shared_idx = np.flatnonzero(frequencies > 1)
    min_overlap = -(-len(hashes) * threshold.numerator // threshold.denominator)
    if not 0 < min_overlap <= len(shared_idx):
        return {}
    shared_idx = shared_idx[np.argsort(frequencies[shared_idx], kind="stable")]
    max_missing = len(shared_idx) - min_overlap
    min_matches = choose_min_matches(frequencies[shared_idx], max_missing)
    return {
        "digest": xxhash.xxh3_128_digest(hashes.tobytes()),
        "tokens": hashes[shared_idx].view(np.int64),
        "matches": min_matches,
        "n_prefix": max_missing + min_matches,
        "n_rare": int(
            (frequencies[shared_idx[: max_missing + min_matches]] <= max_rare).sum()
        ),
    }


def choose_min_matches(frequencies: np.ndarray, spare: int) -> int:
    """Choose how many prefix tokens a candidate must match, minimizing the estimated cost.

    A similar set lacks at most ``spare`` of the tokens, so it contains at least k of the first
    ``spare + k``. A longer prefix matches more postings, but each candidate needs k of them, which
    leaves fewer candidates to verify.
    """
    n_postings = np.cumsum(frequencies[: spare + MAX_MATCHES] - 1, dtype=float)[spare:]
    n_candidates = n_postings / np.arange(1, len(n_postings) + 1)
    return (
        int(
            np.argmin(n_postings + n_candidates * len(frequencies) / TOKENS_PER_POSTING)
        )
        + 1
    )


def compare_blocks(threshold: Fraction, sets: pa.Table) -> pa.Table:
    """Find similar sets between the two blocks of a tile, or within its only block.

    Pairs are never emitted. Each linked set gets one ``LINKS_SCHEMA`` row, with the number of
    documents it links to in this tile and the smallest id in its local connected component.
    """
    sets = sets.sort_by("doc_id")
    doc_ids, sizes, min_matches, n_copies, block_ids = (
        sets[name].to_numpy()
        for name in ("doc_id", "size", "matches", "copies", "block")
    )
    pair_mask = np.triu(np.ones((len(sets), len(sets)), bool), 1)
    if sets["low_block"][0] != sets["high_block"][0]:
        pair_mask &= block_ids[:, None] != block_ids
    pairs = np.array(np.nonzero(pair_mask))

    pairs = pairs[:, _intersection_sizes(sets["earlier_homes"], pairs) == 0]
    pairs = pairs[
        :, _intersection_sizes(sets["prefix"], pairs) >= min_matches[pairs].min(axis=0)
    ]
    overlap = _intersection_sizes(sets["tokens"], pairs)
    union = sizes[pairs].sum(axis=0) - overlap
    pairs = pairs[:, overlap * threshold.denominator >= union * threshold.numerator]

    n_links = np.zeros(len(sets), np.int64)
    np.add.at(n_links, pairs.ravel(), n_copies[pairs[::-1]].ravel())
    roots = doc_ids[_find_component_roots(pairs, len(sets))]
    return pa.table({"doc_id": doc_ids, "linked_to": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _intersection_sizes(lists: pa.ChunkedArray, pairs: np.ndarray) -> np.ndarray:
    """Count the values shared by each pair of lists, using bitsets over the repeated values."""
    lists = lists.combine_chunks()
    counts = np.zeros(pairs.shape[1], np.int64)
    values = lists.flatten().to_numpy()
    if not (len(values) and len(counts)):
        return counts
    order = np.argsort(values)
    freqs = np.diff(arrays.run_bounds(values[order]))
    row_idx = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    row_idx = row_idx[order[np.repeat(freqs > 1, freqs)]]
    freqs = freqs[freqs > 1]
    bit_idx = np.repeat(np.arange(len(freqs), dtype=np.uint64), freqs)
    bitsets = np.zeros((len(lists), len(freqs) // 64 + 1), np.uint64)
    word_idx = row_idx * bitsets.shape[1] + (bit_idx >> 6).view(np.int64)
    np.add.at(bitsets.ravel(), word_idx, 1 << (bit_idx & 63))

    batch_size = BITSET_WORDS_PER_BATCH // bitsets.shape[1] + 1
    for start in range(0, len(counts), batch_size):
        left, right = bitsets.take(pairs[:, start : start + batch_size], axis=0)
        counts[start : start + batch_size] = np.bitwise_count(left & right).sum(axis=1)
    return counts


def _find_component_roots(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    roots = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots
