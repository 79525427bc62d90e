"""Test suffix-array deduplication against a reference that stores all earlier windows in a set."""

import random

import pytest

from gridlens.llm import shards, substring_dedup
from gridlens.llm.substring_dedup import remove_repeated_substrings
from tests.llm import plain
from tests.llm.plain import make_documents_df
from tests.support import values


@pytest.mark.parametrize(
    "min_bytes, shard_bytes, max_shards",
    [(50, 900_000, 64), (50, 1500, 64), (50, 900, 3), (9, 4000, 5)],
)
def test_dedup_is_independent_of_sharding(
    spark, monkeypatch, min_bytes, shard_bytes, max_shards
):
    monkeypatch.setattr(substring_dedup, "MAX_SHARDS_PER_ANCHOR", max_shards)
    monkeypatch.setattr(substring_dedup, "WINDOWS_AT_ONCE", 333)
    monkeypatch.setattr(shards, "FINGERPRINTS_PER_BUCKET", 1000)
    texts = plain.make_corpus_with_duplicates(seed=1, crowd=30)
    result = remove_repeated_substrings(
        make_documents_df(spark, texts), min_bytes, shard_bytes
    )
    assert values(result) == plain.reference_repeated_substrings(texts, min_bytes)


def test_dedup_matches_reference_on_sample_documents(spark, sample_texts):
    result = remove_repeated_substrings(
        make_documents_df(spark, sample_texts), shard_bytes=25_000
    )
    assert values(result) == plain.reference_repeated_substrings(sample_texts, 50)


def test_removes_only_full_windows_seen_in_earlier_documents(spark, bystanders):
    passage = plain.make_random_text(random.Random(0), 40)[:100]
    rows = [
        (1, passage[:25]),
        (2, passage[25:74]),
        (3, passage + passage),
        (3, passage),
        (4, f"<{passage[:49]}|{passage[50:]}>"),
        (None, passage),
        (None, None),
    ]
    result = remove_repeated_substrings(
        make_documents_df(spark, rows).withColumns(bystanders)
    )
    unchanged = [
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id != 4
    ]
    assert set(values(result, "doc_id", "kept")) == {
        *unchanged,
        (4, f"<{passage[:49]}|>".encode()),
    }


def test_deduplicates_long_repetitive_text(spark):
    rows = [(1, "ab" * 150_000), (2, "é" + "ba" * 150_000)]
    result = remove_repeated_substrings(
        make_documents_df(spark, rows), shard_bytes=100_000
    )
    assert values(result, "doc_id", "kept") == [(1, b"ab" * 150_000), (2, "é".encode())]


def test_empty_input_returns_no_rows(spark):
    assert values(remove_repeated_substrings(make_documents_df(spark, []))) == []
