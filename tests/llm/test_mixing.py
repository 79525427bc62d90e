"""Tests for source mixing by Poisson resampling: copy counts, source shares and determinism."""

import math
from collections import Counter
from itertools import accumulate, count, product

import pytest
from pyspark.sql import functions as F

from gridlens.llm.mixing import mix_sources, poisson_quantile, compute_repetition_rates
from tests.support import values


@pytest.fixture
def lopsided(spark):
    """Return a skewed corpus: 9,000 web documents, 900 books and 100 with a null source."""
    doc_id = F.col("id")
    source = F.when(doc_id < 9000, "web").when(doc_id < 9900, "books")
    return spark.range(10_000).select(
        doc_id.alias("doc_id"), F.lit("text").alias("text"), source.alias("source")
    )


def quantile(mean, probability):
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability)


def test_copy_counts_match_poisson_quantile_of_doc_id_hash(lopsided):
    rates = {"web": 0.5 / 0.9, "books": 0.4 / 0.09, None: 0.1 / 0.01}
    rows = values(lopsided.select("doc_id", "source", F.xxhash64(F.lit(0), "doc_id")))
    expected = {
        key: quantile(rates[source], key_hash % 2**64 / 2**64)
        for key, source, key_hash in rows
    }
    mixed_df = mix_sources(lopsided, {"web": 5, "books": 4, None: 1})
    assert Counter(doc_id for (doc_id,) in values(mixed_df, "doc_id")) == Counter(
        expected
    )


def test_poisson_quantile_inverts_cdf(spark):
    cases = list(product([0.0, 0.01, 1.0, 7.5, 2000.0], [0.0, 0.2, 0.5, 0.999]))
    result_df = spark.createDataFrame(cases, "mean double, p double").select(
        "*", poisson_quantile(F.col("mean"), F.col("p")).alias("count")
    )
    assert values(result_df) == [
        (mean, p, mean and quantile(mean, p)) for mean, p in cases
    ]


def test_mix_matches_target_shares_and_shuffles_deterministically(
    lopsided, either_size
):
    weights = {"web": 5, "books": 4, None: 1, "absent": 99}
    rows = mix_sources(lopsided, weights, epochs=2).collect()
    assert Counter(row.source for row in rows) == pytest.approx(
        {"web": 10_000, "books": 8000, None: 2000}, rel=0.06
    )
    assert len({(row.doc_id, row.copy_no) for row in rows}) == len(rows)
    sampled_web_ids = {row.doc_id for row in rows if row.source == "web"}
    assert len(sampled_web_ids) / 9000 == pytest.approx(1 - math.exp(-10 / 9), abs=0.02)
    assert 430 < sum(row.source == "web" for row in rows[:1000]) < 570
    assert mix_sources(lopsided.repartition(3), weights, epochs=2).collect() == rows
    assert mix_sources(lopsided, weights, epochs=2, seed=1).take(5) != rows[:5]


def test_temperature_upsamples_small_sources_and_unlisted_sources_are_dropped(lopsided):
    shares = dict(values(compute_repetition_rates(lopsided), "source", "target_share"))
    assert shares["books"] / shares[None] == pytest.approx(3)
    assert (
        values(compute_repetition_rates(lopsided, temperature=1), "repetition_rate")
        == [(pytest.approx(1),)] * 3
    )
    assert mix_sources(lopsided, {"absent": 1}).count() == 0
    with pytest.raises(ValueError, match="not negative"):
        compute_repetition_rates(lopsided, {"web": -1})


def test_preserves_edge_case_rows_and_extra_columns(spark, either_size, bystanders):
    rows = [(None, None, None), (1, "", "a"), (1, "", "a"), (2, "x" * 1_000_000, "a")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    documents = documents.withColumns(bystanders | {"copy_no": F.lit("old")})
    mixed_df = mix_sources(documents, temperature=1, epochs=12)
    assert set(bystanders) < set(mixed_df.columns)
    assert values(mixed_df.filter("copy_no = 1"), "doc_id", "text", "source") == rows
    assert mix_sources(documents.limit(0)).count() == 0
