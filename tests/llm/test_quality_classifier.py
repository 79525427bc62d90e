"""Tests for the PU quality classifier: risk minimisation, prior estimation and held-out accuracy."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.llm import jobs, pu_learning
from gridlens.llm.quality_classifier import describe, train_classifier
from gridlens.llm.quality_signals import N_FEATURES, build_features, signals_of
from tests.llm import plain
from tests.llm.plain import make_documents_df
from tests.support import compute_roc_auc, values


def fit_in_memory(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    def aggregate_losses(weights):
        return np.array(
            [
                pu_learning.compute_loss_sums(rows, weights)
                for rows in (positives, unlabelled)
            ]
        )

    return pu_learning.minimise_risk(
        aggregate_losses, prior, np.zeros(positives.shape[1])
    )


@pytest.mark.parametrize(("prior", "is_clamped"), [(0.5, False), (0.8, True)])
def test_fit_minimises_non_negative_risk(prior, is_clamped):
    rng = np.random.default_rng(0)
    good, bad = (
        np.insert(rng.normal(mean, 1, (500, 2)), 0, 1, axis=1) for mean in (1.5, -1.5)
    )
    positives = good[:200]
    unlabelled = np.vstack([good[200:], bad[:200]])

    def compute_risks(weights):
        def loss(rows, label):
            return np.log1p(np.exp(-label * rows @ weights)).mean()

        penalty = pu_learning.RIDGE / len(positives) * (weights[1:] ** 2).sum() / 2
        negative_risk = loss(unlabelled, -1) - prior * loss(positives, -1)
        return (
            prior * loss(positives, 1) + max(0, negative_risk) + penalty,
            negative_risk,
        )

    weights = fit_in_memory(positives, unlabelled, prior)
    min_risk, negative_risk = compute_risks(weights)
    assert all(
        compute_risks(weights + delta)[0] > min_risk - 1e-4
        for delta in rng.normal(0, 0.1, (300, 3))
    )
    assert (abs(negative_risk) < 1e-3) == is_clamped


@pytest.mark.parametrize("share", [0.2, 0.9, 1.0])
def test_prior_estimate_is_close_and_does_not_overestimate(share):
    rng = np.random.default_rng(1)
    good = rng.poisson(10, 25_000)
    bad = rng.poisson(30, 20_000)
    mixture = np.concatenate(
        [good[: round(20_000 * share)], bad[round(20_000 * share) :]]
    )
    counts = (np.bincount(bins, minlength=80) for bins in (good[20_000:], mixture))
    assert share - 0.04 < pu_learning.estimate_prior(*counts) <= share


def test_distributed_fit_matches_in_memory_fit_and_handles_edge_cases(
    spark, bystanders
):
    rng = random.Random(1)
    good = [plain.make_random_text(rng, rng.randint(30, 200)) + "." for _ in range(150)]
    # Synthetic negatives, created by corrupting good texts.
    bad = [text.upper() for text in good[:25]] + [
        text.replace(" ", " ## ") for text in good[:25]
    ]
    edge_cases = [
        (None, text)
        for text in [*plain.EDGE_CASE_TEXTS, plain.make_random_text(rng, 100_000)]
    ]
    rows = [*enumerate(good + bad), (0, good[0]), *edge_cases]
    documents = make_documents_df(spark, rows).withColumns(
        bystanders | {"quality_score": F.lit("x")}
    )
    positives_df = make_documents_df(
        spark, [(doc_id, "") for doc_id in [None, 5, 999, *range(100)]]
    )
    model = train_classifier(describe(documents.repartition(3)), positives_df)

    signals = np.float32([signals_of(text or "") for _, text in rows])
    features = build_features(signals, model.centre, model.spread)
    positives = features[[doc_id in range(100) for doc_id, _ in rows]]
    assert model.weights == pytest.approx(
        fit_in_memory(positives, features, model.prior), abs=1e-6
    )
    assert 0.6 < model.prior < 0.75

    scored_df = model.score(documents)
    assert set(bystanders) < set(scored_df.columns)
    scores = dict(values(scored_df, "text", "quality_score"))
    assert min(map(scores.get, good)) > 0.5 > max(map(scores.get, bad))
    assert scores[None] == scores[""] == scores["\n\n"] == 0
    assert all(0 <= score <= 1 for score in scores.values())


def test_empty_training_set_produces_neutral_scores(spark):
    empty_df = make_documents_df(spark, [])
    model = train_classifier(describe(empty_df), empty_df)
    assert (
        model.weights.tolist() == [0] * N_FEATURES
        and values(model.score(empty_df)) == []
    )
    assert values(
        model.score(make_documents_df(spark, {1: "text"})), "quality_score"
    ) == [(0.5,)]


def test_auc_and_accuracy_on_held_out_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out_df = (
        jobs.quality_scores(spark, sample_dir).join(labels, "doc_id").filter("held_out")
    )
    y_true, scores, y_pred = zip(*values(held_out_df, "quality", "score", "predicted"))
    assert compute_roc_auc(y_true, scores) > 0.97
    assert sum(a == b for a, b in zip(y_true, y_pred)) > 0.95 * len(y_true)
