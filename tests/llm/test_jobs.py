"""End-to-end tests for the jobs and the corpus pipeline."""

import random
import re
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridlens.llm import jobs, jobs_sql
from gridlens.storage.scratch import materialize
from tests.llm import plain
from tests.llm.plain import make_documents_df
from tests.support import assert_same_rows, values


@pytest.mark.parametrize(
    "name",
    ["archived_pages", "shared_lines", "filter_interactions", "training_triples"],
)
def test_job_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as conn:
        for table in ("pages", "documents", "labels", "embeddings"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
        expected = conn.sql(getattr(jobs_sql, name.upper())).to_arrow_table()
    assert_same_rows(getattr(jobs, name)(spark, sample_dir).toArrow(), expected)


def test_similar_documents_match_reference(spark, sample_dir, sample_texts):
    expected = plain.reference_similarity_clusters(sample_texts, 3, "0.9")
    assert (
        values(jobs.similar_documents(spark, sample_dir, count_links=True)) == expected
    )
    assert values(jobs.similar_documents(spark, sample_dir)) == [
        row[:3] for row in expected
    ]


def test_repeated_substrings_match_reference(spark, sample_dir, sample_texts):
    assert values(jobs.repeated_substrings(spark, sample_dir)) == [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for doc_id, size, spans, deduped in plain.reference_repeated_substrings(
            sample_texts, 50
        )
    ]


def test_benchmark_overlaps_match_reference(spark, sample_dir, sample_texts):
    items = list(
        zip(*pq.read_table(f"{sample_dir}/benchmark.parquet").to_pydict().values())
    )
    assert values(jobs.benchmark_overlaps(spark, sample_dir)) == [
        (*counts, len(ids), sha256(",".join(ids).encode()).hexdigest(), contaminated)
        for *counts, ids, contaminated in plain.reference_benchmark_overlaps(
            sample_texts, items
        )
    ]


@pytest.mark.parametrize(
    "job", [jobs.quality_verdicts, jobs.shared_lines, jobs.source_mix]
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, sample_dir, job):
    plan = job(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_each_stage_removes_expected_documents(spark, tmp_path, bystanders):
    rng = random.Random(7)
    texts = {
        doc_id: plain.make_random_text(rng, rng.randint(100, 300))
        for doc_id in range(30)
    }
    footer = plain.make_random_text(rng, 25)
    question = plain.make_random_text(rng, 20)
    texts |= {doc_id: f"{texts[doc_id]}\n{footer}" for doc_id in range(5, 10)}
    texts |= {doc_id: texts[doc_id].replace(" ", " ### ") for doc_id in range(20, 30)}
    texts |= {
        -1: footer,
        30: None,
        31: texts[0],
        32: plain.apply_random_edits(rng, texts[1], 1),
    }
    texts |= {
        33: f"{plain.make_random_text(rng, 100)} {question}",
        34: f"{plain.make_random_text(rng, 900)} {question}",
    }
    labels = spark.range(10, 27).select(
        F.col("id").alias("doc_id"), F.expr("int(id < 20) quality")
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark = make_documents_df(spark, {1: question}).toDF("item_id", "text")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    extra_cols = {
        "source": F.lit("web"),
        "n_chars": F.length("text"),
        "kept": F.lit("yes"),
    }
    docs = make_documents_df(spark, [*texts.items(), (2, texts[2])]).withColumns(
        bystanders | extra_cols
    )
    input_dtypes, remaining_ids = docs.dtypes, set(texts)
    removed_by_stage = [{*range(20, 31)}, {-1}, {31, 32}, {33}]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_by_stage):
        docs, remaining_ids = (
            materialize(stage(spark, docs, str(tmp_path))),
            remaining_ids - removed_ids,
        )
        assert docs.dtypes == input_dtypes
        assert {doc_id for (doc_id,) in values(docs, "doc_id")} == remaining_ids
    texts |= {doc_id: texts[doc_id].split("\n")[0] for doc_id in range(5, 9)}
    assert values(docs, "doc_id", "text", "n_chars", "kept") == [
        (doc_id, texts[doc_id], len(texts[doc_id]), "yes")
        for doc_id in sorted(remaining_ids)
    ]
    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert set() < {doc_id for (doc_id,) in values(mixed_df, "doc_id")} <= remaining_ids


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality_rules", [None, 3, 4, 4]),
        ("line_dedup", [None, 1, 2, 3, 4, 4]),
        ("near_duplicates", [None, 1, 2, 3, 4]),
        ("decontamination", [None, 1, 2, 3, 4, 4]),
        ("source_mixing", None),
    ],
)
def test_each_stage_handles_edge_cases_and_column_collisions(
    spark, sample_dir, name, kept_ids
):
    rng = random.Random(1)
    rows = [
        (None, plain.make_random_text(rng, 50)),
        (1, None),
        (2, ""),
        (3, plain.make_random_text(rng, 50_000)),
    ]
    rows += [(4, plain.make_random_text(rng, 50))] * 2
    colliding_names = [
        "Copy_No",
        "shuffle_key",
        "row",
        "n_words",
        "n_lines",
        "spans",
        "component_id",
    ]
    extra_cols = dict.fromkeys(colliding_names, F.lit("own")) | {
        "source": F.lit(None).cast("string")
    }
    docs = make_documents_df(spark, rows).withColumns(extra_cols)
    actual = values(
        dict(corpus_pipeline.STAGES)[name](spark, docs, sample_dir), *docs.columns
    )
    assert set() < set(actual) <= set(values(docs))
    assert kept_ids in (None, [row[0] for row in actual])


def test_source_mix_accepts_weights_by_name(spark, sample_dir):
    source = spark.read.parquet(f"{sample_dir}/documents.parquet").first().source
    mixed_df = jobs.source_mix(spark, sample_dir, weights=[f"{source}=1"], epochs=0.1)
    assert set(values(mixed_df, "source")) == {(source,)}


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(f"{sample_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
