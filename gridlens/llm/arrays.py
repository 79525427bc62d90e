"""NumPy and Arrow helpers for the work that tasks do on a bounded shard of text."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**64 divided by the golden ratio: odd, with well-mixed bits.
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly, one to one."""
    product = values.view(np.uint64) * ODD_MULTIPLIER
    product ^= product >> 32
    return product


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several consecutive pieces begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions in several ranges, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """The ``offsets`` of the runs in which no column changes."""
    changes = np.zeros(len(columns[0]) + 1, bool)
    changes[[0, -1]] = True
    for values in columns:
        changes[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(changes)


def coverage_mask(
    starts: np.ndarray, stops: np.ndarray, size: int, weights=1
) -> np.ndarray:
    """For each of ``size`` positions, whether the spans over it have a positive total weight."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, starts, weights)
    np.subtract.at(steps, stops, weights)
    return np.cumsum(steps[:-1]) > 0


def sort_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative 64-bit keys in order, and where each came from."""
    place_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + place_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    # Sorting keys that carry their place is several times faster than argsort.
    packed = keys << place_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> place_bits, packed & ((1 << place_bits) - 1)


def slices_by_size(sizes: Sequence[int] | np.ndarray, limit: int) -> list[slice]:
    """Cut items into consecutive slices that exceed ``limit`` by less than their last item."""
    bounds = run_bounds(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    return list(map(slice, bounds, bounds[1:]))


def sliding_uint64_view(data: np.ndarray, reach: int) -> np.ndarray:
    """The little-endian integer at every byte position, with zeros for ``reach`` bytes more."""
    padded = np.pad(data, (0, reach + 8))
    return np.ndarray(len(data) + reach + 1, "<u8", padded, strides=1)


def flatten_binary(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, and the ``offsets`` of its values."""
    values = texts.to_pylist()
    return np.frombuffer(b"".join(values), np.uint8), sizes_to_offsets(
        [len(value) for value in values]
    )


def binary_array(data: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """Bytes cut into values at the given offsets."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Values cut into lists at the given offsets."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def struct_array(**fields) -> pa.Array:
    """A struct of equally long arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def spans_per_text(
    starts: np.ndarray, stops: np.ndarray, text_bounds: np.ndarray
) -> pa.Array:
    """Ordered spans of concatenated texts, as each text's list of its own (start, stop)."""
    bounds = np.searchsorted(starts, text_bounds)
    origin = np.repeat(text_bounds[:-1], np.diff(bounds))
    return list_array(struct_array(start=starts - origin, stop=stops - origin), bounds)


class TokenizedTexts(NamedTuple):
    """The words of texts that were joined with one byte between them."""

    ids: np.ndarray
    vocabulary: pa.Array
    starts: np.ndarray
    stops: np.ndarray
    # The offsets of the texts, in bytes and in words.
    byte_bounds: np.ndarray
    word_bounds: np.ndarray


def split_words(texts: Sequence[bytes], folding: bytes) -> TokenizedTexts:
    """Number the words after mapping each byte through a table in which zero means a gap."""
    folded = b"\0".join(texts).translate(folding)
    inside = np.frombuffer(folded, np.uint8) != 0
    starts, stops = (
        np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2).T
    )
    without_gaps = folded.translate(None, b"\0")
    encoded = binary_array(
        without_gaps, sizes_to_offsets(stops - starts)
    ).dictionary_encode()
    bounds = sizes_to_offsets([len(text) + 1 for text in texts])
    ids = encoded.indices.to_numpy()
    return TokenizedTexts(
        ids, encoded.dictionary, starts, stops, bounds, np.searchsorted(starts, bounds)
    )


def sharded_arrow_column(
    compute: Callable[..., pa.Array],
    schema: str,
    shard_bytes: int,
    text: Column,
    *others: Column
) -> Column:
    """A column that ``compute`` fills from shards of about ``shard_bytes`` of non-null text.

    This bounds a task's working memory, whatever the size of the Arrow batches.
    """

    @F.arrow_udf(schema)
    def by_shard(*columns: pa.Array) -> pa.Array:
        shards = slices_by_size(pc.binary_length(columns[0]).to_numpy(), shard_bytes)
        return pa.concat_arrays(
            [compute(*(column[at] for column in columns)) for at in shards]
        )

    return by_shard(text, *others)
