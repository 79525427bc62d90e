"""Tests that relays between shards and buckets preserve results and keep shuffle rows near linear."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.llm import arrays, jaccard_join, shards, substring_dedup
from gridlens.llm.shingle_sets import FREQUENCY_AGGREGATOR
from tests.llm import plain
from tests.llm.plain import make_documents_df
from tests.support import values


@pytest.fixture(autouse=True)
def small_relays(monkeypatch):
    monkeypatch.setattr(shards, "MAX_DIRECT_SHARDS", 0)
    monkeypatch.setattr(shards, "RELAY_FAN", 3)
    monkeypatch.setattr(shards, "FINGERPRINTS_PER_BUCKET", 1000)


def test_similar_documents_with_relays_match_reference(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SHARD_BYTES", 5000)
    texts = plain.make_corpus_with_duplicates(seed=4, crowd=20)
    result_df = jaccard_join.cluster_similar_documents(
        make_documents_df(spark, texts), count_links=True
    )
    assert values(result_df) == plain.reference_similarity_clusters(texts, 5, "0.8")


def test_repeated_substrings_with_relays_match_reference(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "MAX_SHARDS_PER_ANCHOR", 4)
    texts = plain.make_corpus_with_duplicates(seed=4, crowd=20)
    result_df = substring_dedup.remove_repeated_substrings(
        make_documents_df(spark, texts), 50, 4000
    )
    assert values(result_df) == plain.reference_repeated_substrings(texts, 50)


def test_shuffled_rows_scale_roughly_linearly_with_shard_count(spark, monkeypatch):
    monkeypatch.setattr(shards, "RELAY_FAN", 20)

    def count_shuffled_rows(n_shards: int) -> int:
        documents = spark.range(n_shards * 1000 - 1).select(F.col("id").alias("doc_id"))
        corpus = shards.Shards(
            documents.withColumn("text", F.lit("")), 1000 * shards.ROW_BYTES
        )
        routing = corpus.routing(shards.ROW_BYTES)

        def build_requests(shard, rows):
            hashes = arrays.mix_hash64(np.append(rows["doc_id"].to_numpy(), -1))
            return shards.Fingerprints(hashes, routing).ask(
                shard, np.ones(len(hashes)), np.add
            )

        relay_input_df, relay_output_df = shards.relay(
            corpus.map(build_requests, shards.QUESTIONS), FREQUENCY_AGGREGATOR, routing
        )
        group_sizes = values(relay_input_df.groupBy("route", "relay").count(), "count")
        group_sizes += values(relay_output_df.groupBy("route").count(), "count")
        assert max(group_sizes) <= (20,)
        return sum(n_rows for (n_rows,) in group_sizes)

    assert 4 <= count_shuffled_rows(80) / count_shuffled_rows(20) < 4.7
