"""Test iterative and approximate jobs against single-machine reference implementations."""

import math
import statistics
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.functions import risk
from gridlens.models import load_shapes, scorecard
from gridlens.models.metrics import evaluate
from gridlens.operators import inventory, power, volatility
from gridlens.schema import KEY
from gridlens.sources.tables import read_table
from tests.support import at, make_input_df, records, values


def clip(numbers: list[float]) -> tuple:
    remaining, rounds = numbers, 0
    while True:
        mean, stddev = statistics.fmean(remaining), statistics.stdev(remaining)
        inliers = [
            value
            for value in remaining
            if stddev == 0 or abs(value - mean) <= 3 * stddev
        ]
        if len(inliers) == len(remaining):
            cv = 100 * stddev / mean if mean else None
            return (
                len(remaining),
                len(numbers) - len(remaining),
                rounds,
                mean,
                stddev,
                cv,
            )
        remaining, rounds = inliers, rounds + 1


def test_sigma_clipping_iterates_until_no_outliers_remain(spark, either_size):
    rng = np.random.default_rng(3)
    series = {
        "BIG": [*rng.normal(4000, 100, 300), 5000.0, 2e4, -1e6, 1e12],
        "BIG_FLAT": [0.1] * 80 + [9.0],
        "FLAT": [0.1] * 7,
        "SMALL": [*rng.normal(10, 1, 25), 30.0, 500.0],
        "ZERO": [-1.0, 0.0, 1.0],
    }
    rows = [
        {"country_code": code, "metric": "demand_mw", "value": value}
        for code, numbers in (series | {"FEW": [1.0, 2.0]}).items()
        for value in [*numbers, None, math.nan, math.inf]
    ]
    result = values(
        volatility.compute_robust_volatility(make_input_df(spark, "observations", rows))
    )
    assert result == [
        pytest.approx((code, *clip(numbers))) for code, numbers in series.items()
    ]
    assert result[0][3] >= 4


def k_means(shapes: np.ndarray, max_rounds: int) -> tuple[np.ndarray, np.ndarray]:
    def compute_centroid_distances(clusters):
        distances = np.full((len(shapes), 4), np.inf)
        for label in set(clusters):
            distances[:, label] = np.linalg.norm(
                shapes - shapes[clusters == label].mean(0), axis=1
            )
        return distances

    clusters = shapes.argmax(axis=1) // 6
    for _ in range(max_rounds):
        clusters = compute_centroid_distances(clusters).argmin(axis=1)
    return (
        clusters,
        compute_centroid_distances(clusters)[np.arange(len(shapes)), clusters],
    )


@pytest.mark.parametrize("max_rounds", [1, 50])
def test_load_shape_clusters_match_reference_k_means(spark, max_rounds):
    demand = np.random.default_rng(5).uniform(50, 100, (40, 48))
    # No day peaks at night, so the first cluster starts empty.
    demand[:, :12] = 50
    start = at("2024-01-01")
    series = {"metric": "demand_mw", "source": None}
    rows = [
        series
        | {"timestamp": start + timedelta(days=day, minutes=30 * slot), "value": mw}
        for (day, slot), mw in np.ndenumerate(demand)
    ]
    invalid = [
        row | {"value": value} for row in rows[:2] for value in (0.0, -5.0, math.nan)
    ]
    incomplete = [row | {"source": "short"} for row in rows[2:48] + invalid]
    observations = make_input_df(spark, "observations", rows + invalid + incomplete)

    shapes = load_shapes.daily_shapes(observations)
    result = load_shapes.cluster_shapes(shapes, max_rounds=max_rounds)
    days, clusters, distances = zip(*values(result, "day", "cluster", "distance"))
    hourly = demand.reshape(40, 24, 2).mean(axis=2)
    expected = k_means(hourly / hourly.mean(axis=1, keepdims=True), max_rounds)
    assert days == tuple(date(2024, 1, 1) + timedelta(days=day) for day in range(40))
    assert list(clusters) == expected[0].tolist()
    assert distances == pytest.approx(expected[1].tolist())


def test_approx_quantiles_are_within_rank_tolerance(spark):
    rng = np.random.default_rng(2)
    series = {
        "MANY": rng.lognormal(8, 1, 30_000).round(),
        "ONE": [5.0],
        "TWO": [-1.0, 1.0],
    }
    rows = [
        {"country_code": code, "metric": "demand_mw", "value": value}
        for code, numbers in series.items()
        for value in [*numbers, None, math.inf]
    ]
    result = records(
        power.load_quantiles(make_input_df(spark, "observations", rows).repartition(7))
    )
    assert len(result) == len(series)
    for row in result:
        numbers = np.sort(series[row["country_code"]])
        n = len(numbers)
        rank_tolerance = 0.005 * len(numbers) + 1
        assert (row["n_values"], row["min_mw"], row["max_mw"]) == (
            n,
            numbers[0],
            numbers[-1],
        )
        for name, quantile in power.QUANTILES.items():
            ranks = np.flatnonzero(numbers == row[name]) + 1
            assert np.abs(ranks - quantile * n).min() <= rank_tolerance


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, data):
    observations = read_table(spark, request.getfixturevalue(data), "observations")
    groups = defaultdict(list)
    for timestamp, code, metric, source in values(observations, *KEY):
        for group in (metric, None):
            groups[group].append((code, timestamp, (code, metric, source)))
    profile = values(inventory.approx_profile(observations))
    assert len(profile) == len(groups)
    for metric, n_rows, *estimates in profile:
        assert n_rows == len(groups[metric])
        exact = [len(set(column)) for column in zip(*groups[metric])]
        assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_gradient_is_zero_at_refitted_weights(spark, awkward_dir):
    telemetry = read_table(spark, awkward_dir, "grid_telemetry")
    fitted = records(scorecard.refit_weights(telemetry))
    flags = {"intercept": F.lit(1), **risk.risk_factors()}
    labelled = telemetry.filter("outage_24h IN (0, 1)").withColumns(flags)
    train_data = np.array(
        values(labelled, "outage_24h", *(row["term"] for row in fitted))
    )
    labels = train_data[:, 0]
    features = train_data[:, 1:]
    weights = np.array([row["weight"] for row in fitted])
    gradient = features.T @ (1 / (1 + np.exp(-features @ weights)) - labels) + weights
    assert len(fitted) == 9 and np.abs(gradient).max() < 1e-7
    assert [row["n_active"] for row in fitted] == features.sum(axis=0).tolist()
    assert [row["odds_ratio"] for row in fitted] == pytest.approx(
        np.exp(weights).tolist()
    )


def test_roc_auc_counts_ties_as_half(spark, either_size):
    scored = spark.createDataFrame(
        [("a", 0, 0.1), ("a", 0, 0.4), ("a", 1, 0.4), ("a", 1, 0.8), ("b", 0, 0.5)],
        "model string, outage_24h int, probability double",
    )
    assert values(evaluate(scored, ["model"])) == [
        ("a", 2, 2, 1.0, 0.5, 0.875),
        ("b", 0, 1, 0.0, 0.0, None),
    ]


def test_empty_input_returns_empty_or_zero_results(spark):
    observations = make_input_df(spark, "observations", [])
    assert values(volatility.compute_robust_volatility(observations)) == []
    assert (
        values(load_shapes.cluster_shapes(load_shapes.daily_shapes(observations))) == []
    )
    assert values(inventory.approx_profile(observations)) == [(None, 0, 0, 0, 0)]
    weights = scorecard.refit_weights(make_input_df(spark, "grid_telemetry", []))
    assert values(weights, "n_active", "weight") == [(0, 0.0)] * 9
