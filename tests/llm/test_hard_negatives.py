"""Tests for hard negative mining against brute force, and for the score bounds used in pruning."""

import math
import random
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridlens.llm import hard_negatives
from gridlens.llm.anchor_tree import AnchorTree, TopCandidates
from gridlens.llm.hard_negatives import mine_hard_negatives
from tests.support import values

SCHEMA = "vec_id bigint, embedding array<double>, label string"


def brute_force_triplets(rows: list[tuple], is_anchor) -> list[tuple]:
    quantized = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and x - x == 0 for x in vector)
    }
    triplets = []
    for anchor in filter(is_anchor, quantized):
        anchor_vec, anchor_label = quantized[anchor]
        ranked = sorted(
            (-sum(map(mul, anchor_vec, v)), key, label)
            for key, (v, label) in quantized.items()
        )
        positives = [
            (key, -s)
            for s, key, label in ranked
            if label == anchor_label and key != anchor
        ]
        negatives = [(key, -s) for s, key, label in ranked if label != anchor_label]
        for positive, pos_score in positives[:5]:
            in_range = [
                (key, score)
                for key, score in negatives
                if 50 * pos_score <= 100 * score <= 95 * pos_score
            ]
            for rank, (negative, score) in enumerate(in_range[:3], 1):
                triplets.append((anchor, positive, rank, negative, pos_score, score))
    return sorted(triplets)


def test_triplets_match_brute_force(spark, bystanders, as_if_huge, monkeypatch):
    for setting, size in {
        "BLOCK_ROWS": 4,
        "BATCH_ROWS": 16,
        "STRIPE_BYTES": 4000,
    }.items():
        monkeypatch.setattr(hard_negatives, setting, size)
    rng = random.Random(2)
    vectors = [
        rng.choices([-1.0, -0.99, 0.0, 0.01, 0.5, 0.51, 1.0, 1.01], k=3)
        for _ in range(200)
    ]
    vectors += [[1.0, 0.5, 0.0]] * 100 + [
        [],
        [0.0] * 3,
        [-1e-9],
        [0.5] * 40,
        [9e4, 1.0, -7e4],
    ] * 4
    vectors += [None, [math.nan, 1.0], [None, 1.0], [-math.inf]] * 3
    rng.shuffle(vectors)
    labels = ["a", "a", "a", "b", "", None]
    rows = [(n, vector, rng.choice(labels)) for n, vector in enumerate(vectors, -50)]
    rows += [
        *rows[:30],
        (None, [1.0] * 3, "a"),
        (1000, [1.0] * 3, "alone"),
        (1005, [], "b"),
    ]
    extra_cols = bystanders | {
        "label": F.col("label"),
        "vector": F.lit(0),
        "row": F.lit(0),
    }
    embeddings = spark.createDataFrame(rows, SCHEMA).withColumns(extra_cols)
    expected = brute_force_triplets(rows, lambda vec_id: vec_id % 5 == 0)
    assert values(mine_hard_negatives(embeddings, F.col("vec_id") % 5 == 0)) == expected
    assert len(expected) > 500 and any(row[-1] == 0 for row in expected)


def test_empty_input_returns_no_triplets(spark):
    assert (
        values(mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)))
        == []
    )


@pytest.mark.parametrize("magnitude", [100, 10**6, 10**9])
def test_scores_are_exact_and_within_bounds(magnitude):
    rng = np.random.default_rng(1)
    anchors, candidates = (
        rng.integers(-magnitude, magnitude, (n, 4)) for n in (30, 50)
    )
    anchors[10:20] = anchors[0] + rng.integers(0, 2, (10, 4))
    expected, visited = anchors @ candidates.T, []

    def check_bounds_and_sample(anchor, low, high):
        assert (low <= expected[anchor]).all() and (expected[anchor] <= high).all()
        return rng.random(len(candidates)) < 0.5

    for anchor, indices, scores in AnchorTree(anchors).scores(
        candidates, check_bounds_and_sample
    ):
        assert (scores == expected[anchor, indices]).all()
        visited.append(anchor)
    assert sorted(visited) == list(range(30))


def test_clustered_anchors_prune_most_candidates():
    rng = np.random.default_rng(4)
    anchors = rng.integers(-100, 100, (5, 16)).repeat(40, axis=0) + rng.integers(
        -3, 4, (200, 16)
    )
    candidates = rng.integers(-100, 100, (2000, 16))
    top_k = TopCandidates(
        pa.array([[{"floor": 25_000, "ceiling": 40_000}]] * 200), count=3
    )
    n_scored = [
        len(indices)
        for _, indices, _ in AnchorTree(anchors).scores(candidates, top_k.overlap)
    ]
    assert sum(n_scored) < 0.25 * 200 * 2000


def test_int64_score_overflow_raises():
    large_vectors = np.full((1, 2), 2**40)
    with pytest.raises(OverflowError, match="smaller scale"):
        next(AnchorTree(large_vectors).scores(large_vectors, wanted=None))
