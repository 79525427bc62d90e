"""Test the suffix array and FM-index against naive sorting and linear scans."""

from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from gridlens.llm import arrays
from gridlens.llm.fm_index import NO_SYMBOL, FMIndex
from gridlens.llm.suffix_array import WindowIndex, build_lcp_array, build_suffix_array

byte_chunks = st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"abcdefghij" * 3])
repetitive_bytes = st.lists(byte_chunks, max_size=40).map(b"".join)


def to_byte_array(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8)


@given(repetitive_bytes)
def test_suffixes_are_sorted(data):
    assert build_suffix_array(to_byte_array(data)).tolist() == sorted(
        range(len(data)), key=lambda i: data[i:]
    )


@given(repetitive_bytes, st.integers(1, 50))
def test_lcp_array_matches_brute_force(data, limit):
    suffix_array = build_suffix_array(to_byte_array(data))
    prefixes = [
        data[start : start + limit].ljust(limit, b"\0")
        for start in [len(data), *suffix_array]
    ]
    expected = [len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert (
        build_lcp_array(to_byte_array(data), suffix_array, limit).tolist() == expected
    )


@given(repetitive_bytes, repetitive_bytes, st.integers(1, 12))
def test_window_index_search_matches_dict_lookup(corpus, query, length):
    index = WindowIndex(to_byte_array(corpus), length)
    window_ids = {
        corpus[i : i + length].ljust(length, b"\0"): n
        for i, n in enumerate(index.numbers)
    }
    assert len(set(index.numbers)) == len(set(window_ids.values())) == len(window_ids)
    starts = np.arange(max(len(query) - length + 1, 0))
    expected = [window_ids.get(query[start : start + length], -1) for start in starts]
    assert index.find(to_byte_array(query), starts).tolist() == expected


@given(
    st.lists(st.integers(1, 5), max_size=150),
    st.lists(
        st.lists(st.integers(1, 9), min_size=1, max_size=3), min_size=1, max_size=8
    ),
)
def test_fm_index_locates_all_occurrences(symbols, phrases):
    padded = np.array([phrase + [NO_SYMBOL] * (3 - len(phrase)) for phrase in phrases])
    matches = FMIndex(np.array(symbols), sample_step=4).occurrences(padded)
    assert sorted(zip(*matches)) == [
        (phrase_id, start)
        for phrase_id, phrase in enumerate(phrases)
        for start in range(len(symbols))
        if symbols[start : start + len(phrase)] == phrase
    ]


@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 3)))
def test_sorts_keys_of_any_bit_width(numbers):
    keys, order = arrays.sort_with_order(np.array(numbers, np.int64))
    assert keys.tolist() == [numbers[i] for i in order] == sorted(numbers)
