"""Tests for benchmark overlap detection, checked against a brute-force n-gram scan."""

import random

import pytest
from pyspark.sql import functions as F

from gridlens.llm import decontamination
from gridlens.llm.decontamination import find_overlaps, remove_spans
from tests.llm import plain
from tests.llm.plain import make_documents_df
from tests.support import get_query_plan, values

REPORT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).toDF("item_id", "text")


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_overlaps_match_brute_force_reference(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 2000)
    rng = random.Random(5)
    texts = plain.make_corpus_with_duplicates(seed=5) | {
        7: plain.make_random_text(rng, 100_000, vocabulary=6)
    }
    excerpts = [
        text.split(" ")[2 : rng.choice([5, 15, 30])] for text in texts.values() if text
    ]
    items = [
        (item_id, ", ".join(words).upper())
        for item_id, words in enumerate(excerpts[::4])
    ]
    items += [(100, None), (101, "?!"), (9, "É"), (102, items[-1][1]), items[-1]]
    tables = make_documents_df(spark, texts), make_benchmark_df(spark, items)
    overlaps = find_overlaps(*tables, block_bytes=block_bytes)
    expected = plain.reference_benchmark_overlaps(texts, items)
    assert {row[-1] for row in expected} == {True, False}
    assert values(overlaps, *REPORT_COLUMNS) == expected


def test_scans_documents_once_with_multiple_blocks(spark, tmp_path):
    make_documents_df(spark, {1: "w7"}).write.parquet(f"{tmp_path}/documents")
    documents = spark.read.parquet(f"{tmp_path}/documents")
    benchmark = make_benchmark_df(
        spark, [(item_id, f"w{item_id}") for item_id in range(200)]
    )
    overlaps = find_overlaps(documents, benchmark, block_bytes=20)
    assert set(overlaps.inputFiles()) == set(documents.inputFiles())
    assert get_query_plan(overlaps).count(") ArrowEvalPython") == 1
    assert values(overlaps, "item_ids") == [(["7"],)]


def test_merges_and_removes_overlapping_spans(spark, bystanders):
    rows = [
        (1, "Ça: red, GREEN blue! Then red green."),
        (2, "red"),
        (2, "green"),
        (None, None),
    ]
    documents = make_documents_df(spark, rows).withColumns(
        bystanders | {"Spans": F.lit(0)}
    )
    overlaps = find_overlaps(
        documents, make_benchmark_df(spark, [(1, "red green"), (None, "green blue")])
    )
    cleaned = overlaps.withColumn("text", remove_spans(F.col("text"), F.col("spans")))
    assert set(bystanders) < set(overlaps.columns)
    assert values(cleaned, "doc_id", "text", "n_hit", "item_ids") == [
        (None, None, 0, []),
        (1, "Ça: ! Then .", 5, ["", "1"]),
        (2, "green", 0, []),
        (2, "red", 0, []),
    ]


def test_exactly_five_percent_is_contaminated(spark):
    documents = make_documents_df(spark, {1: "key" + " x" * 19, 2: "key" + " x" * 20})
    overlaps = find_overlaps(documents, make_benchmark_df(spark, [(1, "key")]))
    assert values(overlaps, "doc_id", "contaminated") == [(1, True), (2, False)]


def test_empty_tables(spark):
    rows, empty_rows = [(1, "a b")], []
    overlaps = find_overlaps(
        make_documents_df(spark, rows), make_benchmark_df(spark, empty_rows)
    )
    assert values(overlaps, *REPORT_COLUMNS) == [(1, 2, 0, [], False)]
    assert (
        values(
            find_overlaps(
                make_documents_df(spark, empty_rows), make_benchmark_df(spark, rows)
            )
        )
        == []
    )
