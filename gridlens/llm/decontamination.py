"""Detect and remove benchmark contamination in training documents."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm import arrays
from gridlens.llm.columns import let, null_to_empty, expand_struct
from gridlens.llm.fm_index import NO_SYMBOL, FMIndex
from gridlens.llm.side_tables import SideTable, write_side_table

SPANS = "array<struct<start: bigint, stop: bigint>>"
FOUND = f"n_words bigint, n_hit bigint, spans {SPANS}, item_ids array<string>"
# Words are runs of ASCII letters, digits and non-ASCII bytes, with A-Z lowercased.
WORD_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0 for b in range(256)
).lower()
# Document separator symbol in the index. Word symbols start at the next value.
BOUNDARY = 1
SHARD_BYTES = 4 << 20
# A block packs benchmark items into one row: dictionary-encoded words and per-item offsets.
BLOCK = "item_ids array<string>, vocabulary array<binary>, words array<int>, bounds array<bigint>"
# Each shard records its word bigrams in a hash filter with 2 ** PAIR_BITS slots.
PAIR_BITS = 23


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    contaminated_percent: int = 5,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with a benchmark of ``item_id, text`` rows.

    Searches for every ``window``-word n-gram of each item, or the whole item if it is shorter.
    ``n_hit`` counts how many of the document's ``n_words`` are covered by a match, ``spans`` holds
    their merged UTF-8 byte ranges, and ``item_ids`` lists the matched items as sorted strings. A
    document is ``contaminated`` if it has matches covering at least ``contaminated_percent`` of
    its words.

    Null text is treated as empty in both inputs, and an empty benchmark matches nothing. Item ids
    are deduplicated, and a null id becomes the empty string. Each document row is evaluated
    independently and without truncation. Existing columns with the output names are overwritten,
    and empty ``documents`` input returns no rows.

    Each task builds one FM-index per text shard and streams the benchmark against it from shared
    storage in blocks of about ``block_bytes``. The documents are therefore read once and never
    shuffled, and the benchmark can be arbitrarily large.
    """
    blocks, _ = write_side_table(_blocks(benchmark, block_bytes))
    search = partial(_search_shard, blocks, window)
    text = null_to_empty("text").cast("binary")
    overlaps = expand_struct(
        documents, arrays.sharded_arrow_column(search, FOUND, SHARD_BYTES, text)
    )
    n_hit = F.col("n_hit")
    return overlaps.withColumns(
        {
            "item_ids": F.sort_array("item_ids"),
            "contaminated": (n_hit > 0)
            & (100 * n_hit >= contaminated_percent * F.col("n_words")),
        }
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the ``spans`` returned by ``find_overlaps`` from the text, preserving nulls."""
    starts = F.array_prepend(spans["stop"], 0)
    stops = F.array_append(spans["start"], F.octet_length(text))

    def extract_segments(data: Column) -> Column:
        return F.zip_with(
            starts, stops, lambda a, b: data.substr(a + 1, b - a).cast("string")
        )

    return F.when(
        text.isNotNull(), F.array_join(let(text.cast("binary"), extract_segments), "")
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> DataFrame:
    items = benchmark.select(
        null_to_empty("item_id").alias("item_id"),
        null_to_empty("text").cast("binary").alias("text"),
    )
    n_bytes = (
        items.agg(F.sum(F.octet_length("item_id") + F.octet_length("text"))).first()[0]
        or 0
    )
    block = F.pmod(F.xxhash64("item_id", "text"), n_bytes // block_bytes + 1)
    return (
        items.distinct()
        .groupBy(block.alias("block"))
        .applyInArrow(_build_benchmark_block, BLOCK)
    )


def _build_benchmark_block(items: pa.Table) -> pa.Table:
    words = arrays.split_words(items["text"].to_pylist(), WORD_BYTES)
    columns = (
        items["item_id"].combine_chunks(),
        words.vocabulary,
        words.ids,
        words.word_bounds,
    )
    lists = [
        arrays.list_array(values, arrays.sizes_to_offsets([len(values)]))
        for values in columns
    ]
    return pa.table(lists, ["item_ids", "vocabulary", "words", "bounds"])


class _ShardSearcher:
    """Indexes a shard of documents and accumulates matches across benchmark blocks."""

    def __init__(self, texts: pa.Array):
        self._words = words = arrays.split_words(texts.to_pylist(), WORD_BYTES)
        symbols = np.insert(words.ids + BOUNDARY + 1, words.word_bounds[1:], BOUNDARY)
        self._index = FMIndex(symbols)
        self._ends = np.flatnonzero(symbols == BOUNDARY)
        self._has_pair = np.zeros(1 << PAIR_BITS, bool)
        self._has_pair[_hash_bigrams(symbols)] = True
        self._hit = np.zeros(len(words.ids), bool)
        self._items = [set() for _ in range(len(texts))]

    def search(self, block: pa.RecordBatch, window: int) -> None:
        """Record all matches of a block's n-grams, deduplicating the n-grams before searching."""
        item_ids, vocabulary, words, offsets = (
            column.flatten() for column in block.columns
        )
        shard_vocab = self._words.vocabulary
        symbol_map = (
            pc.index_in(vocabulary, shard_vocab).fill_null(len(shard_vocab)).to_numpy()
            + BOUNDARY
            + 1
        )
        ngrams, item_indices = self._possible(
            symbol_map[words.to_numpy()], offsets.to_numpy(), window
        )
        order = np.lexsort(ngrams.T)
        run_offsets = arrays.run_bounds(*ngrams[order].T)
        phrases = ngrams[order[run_offsets[:-1]]]

        phrase_ids, positions = self._index.occurrences(phrases)
        doc_indices = np.searchsorted(self._ends, positions)
        match_starts = positions - doc_indices
        lengths = (phrases != NO_SYMBOL).sum(axis=1)[phrase_ids]
        self._hit |= arrays.coverage_mask(
            match_starts, match_starts + lengths, len(self._hit)
        )
        doc_indices, phrase_ids = np.divmod(
            np.unique(doc_indices * len(phrases) + phrase_ids), len(phrases)
        )
        items = arrays.list_array(item_ids.take(item_indices[order]), run_offsets).take(
            phrase_ids
        )
        for doc_index, matched_ids in zip(doc_indices, items.to_pylist()):
            self._items[doc_index].update(matched_ids)

    def result(self) -> pa.Array:
        """Return one ``FOUND`` struct per document, merging adjacent matched words into spans."""
        words = self._words
        hits = np.flatnonzero(self._hit)
        doc_indices = np.searchsorted(words.word_bounds, hits, "right") - 1
        run_offsets = arrays.run_bounds(hits - np.arange(len(hits)), doc_indices)
        starts = words.starts[hits[run_offsets[:-1]]]
        stops = words.stops[hits[run_offsets[1:] - 1]]
        return arrays.struct_array(
            n_words=np.diff(words.word_bounds),
            n_hit=np.bincount(doc_indices, minlength=len(self._items)),
            spans=arrays.spans_per_text(starts, stops, words.byte_bounds),
            item_ids=pa.array(map(list, self._items), pa.list_(pa.string())),
        )

    def _possible(self, symbols: np.ndarray, offsets: np.ndarray, window: int) -> tuple:
        """Return the n-grams that pass the shard's bigram prefilter, with their item indices."""
        n_words = np.diff(offsets)
        n_windows = np.maximum(n_words - window + 1, n_words > 0)
        item_indices = np.repeat(np.arange(len(n_words)), n_windows)
        starts = arrays.expand_ranges(offsets[:-1], n_windows)
        lengths = n_words.clip(max=window)[item_indices]
        cum_misses = arrays.sizes_to_offsets(~self._has_pair[_hash_bigrams(symbols)])
        is_candidate = cum_misses[starts + lengths - 1] == cum_misses[starts]
        steps = np.arange(window)
        ngrams = symbols.take(starts[is_candidate, None] + steps, mode="clip")
        return (
            np.where(steps < lengths[is_candidate, None], ngrams, NO_SYMBOL),
            item_indices[is_candidate],
        )


def _search_shard(blocks: SideTable, window: int, texts: pa.Array) -> pa.Array:
    searcher = _ShardSearcher(texts)
    for block in blocks.batches(n_rows=1):
        searcher.search(block, window)
    return searcher.result()


def _hash_bigrams(symbols: np.ndarray) -> np.ndarray:
    bigrams = symbols[:-1].astype(np.int64) << 32 | symbols[1:]
    return (arrays.mix_hash64(bigrams) >> 64 - PAIR_BITS).view(np.int64)
