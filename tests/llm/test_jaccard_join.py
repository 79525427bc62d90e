"""Tests for the Jaccard similarity join against a brute-force, all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from gridlens.llm import jaccard_join, shards
from gridlens.llm.components import connected_components
from gridlens.llm.jaccard_join import drop_near_duplicates, cluster_similar_documents
from gridlens.llm.shingle_sets import MAX_MATCHES, choose_min_matches
from tests.llm import plain
from tests.llm.plain import make_documents_df
from tests.support import values


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(jaccard_join, "SHARD_BYTES", 8000)
    monkeypatch.setattr(jaccard_join, "MAX_RARE", 4)
    monkeypatch.setattr(jaccard_join, "BLOCK_TOKENS", 6000)
    monkeypatch.setattr(shards, "FINGERPRINTS_PER_BUCKET", 3000)


@pytest.mark.parametrize("width, threshold", [(3, "0.9"), (1, "0.5")])
def test_links_and_clusters_match_brute_force(spark, tiny_blocks, width, threshold):
    texts = plain.make_corpus_with_duplicates(seed=2, n_originals=25, crowd=60)
    result_df = cluster_similar_documents(
        make_documents_df(spark, texts), width, float(threshold), True
    )
    assert values(result_df) == plain.reference_similarity_clusters(
        texts, width, threshold
    )


def test_large_duplicate_groups_stay_connected(spark, tiny_blocks, as_if_huge):
    texts = plain.make_corpus_with_duplicates(seed=3, n_originals=25, crowd=90)
    expected = [row[:3] for row in plain.reference_similarity_clusters(texts, 5, "0.8")]
    assert (
        values(cluster_similar_documents(make_documents_df(spark, texts))) == expected
    )


def test_heavily_edited_copies_are_pruned_unless_a_short_document_can_match(
    spark, tiny_blocks
):
    words = [f"w{i}" for i in range(100)]

    def make_edited_copy(doc_id, positions):
        return " ".join(
            f"e{doc_id}.{i}" if i in positions else w for i, w in enumerate(words)
        )

    rng = random.Random(5)
    lightly_edited = {
        doc_id: make_edited_copy(doc_id, rng.sample(range(100), 2))
        for doc_id in range(20)
    }
    heavily_edited = {
        doc_id: make_edited_copy(doc_id, rng.sample(range(100), 8))
        for doc_id in range(20, 60)
    }
    texts = lightly_edited | heavily_edited | {60: make_edited_copy(60, range(92, 100))}
    sets_df = jaccard_join._sets(make_documents_df(spark, texts), 1, Fraction(9, 10))
    candidates_df = jaccard_join._assign_candidate_groups(
        jaccard_join._deduplicate_sets(sets_df), Fraction(9, 10)
    )
    assert {doc_id for (doc_id,) in values(candidates_df, "doc_id")} == set(
        lightly_edited
    )

    texts[61] = " ".join(words[:92])
    expected = [row[:3] for row in plain.reference_similarity_clusters(texts, 1, "0.9")]
    assert expected[60][2] == expected[61][2]
    assert (
        values(cluster_similar_documents(make_documents_df(spark, texts), 1, 0.9))
        == expected
    )


def test_keeps_one_document_per_cluster(spark, bystanders):
    words = [f"w{i}" for i in range(14)]
    long_text = plain.make_random_text(random.Random(0), 200_000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:12]).upper()),
        (3, " ".join(words[3:])),
        *[(4, "twice")] * 2,
        (4, None),
        (5, None),
        (6, None),
        (7, long_text),
        (8, f"{long_text} more"),
        *[(None, "twice")] * 2,
    ]
    documents = make_documents_df(spark, rows).withColumns(bystanders)
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.dtypes == documents.dtypes
    # Document 2 has exactly 8 of the 10 shingles of document 1, and document 3 has 7.
    assert [doc_id for (doc_id,) in values(deduped_df, "doc_id")] == [
        None,
        None,
        1,
        3,
        4,
        5,
        6,
        7,
    ]
    assert values(deduped_df.filter("doc_id = 4"), "text", "place") == [
        ("twice", "place")
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        values(
            cluster_similar_documents(make_documents_df(spark, []), count_links=True)
        )
        == []
    )


def test_prefix_extends_only_over_low_frequency_tokens():
    assert choose_min_matches(np.array([2] * 11 + [5000] * 89), spare=10) == 1
    assert choose_min_matches(np.array([2] * 13 + [5000] * 87), spare=10) == 3
    assert choose_min_matches(np.array([2] * 200), spare=20) == MAX_MATCHES
    assert choose_min_matches(np.array([2]), spare=0) == 1


def test_connected_components_on_path_and_star_graphs(spark):
    chain = random.Random(4).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (300, 300),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges * 2, "a bigint, b bigint")
    )
    expected = {node: 0 for node in range(1, 60)} | {
        node: 100 for node in [*range(101, 140), 200]
    }
    assert values(result_df) == list(expected.items())
