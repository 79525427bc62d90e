"""Test isolation forest anomaly detection."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gridlens.models import anomaly
from gridlens.models.isolation import expected_path_length, grow_tree, path_lengths
from gridlens.operators.risk import flag_rate
from gridlens.plans import models
from gridlens.sources.tables import read_table
from tests.support import make_input_df, records, values

COORDINATES = st.sampled_from(
    [-1e308, -1.0, 0.0, 5e-324, 1.0, math.nextafter(1, 2), 1e308]
)


def cluster(n_rows: int) -> list[dict]:
    rng = np.random.default_rng(4)
    columns = ("generation_mw", "load_mw", "voltage_variance", "temperature")
    points = rng.normal((4000, 5000, 3, 30), (50, 50, 0.2, 1), (n_rows, 4))
    return [dict(zip(columns, point)) for point in points]


@given(
    st.lists(st.tuples(COORDINATES, COORDINATES), min_size=2, max_size=40),
    st.integers(0, 99),
)
def test_path_lengths_match_reference_tree_traversal(rows, seed):
    sample = np.array(rows)
    tree = grow_tree(sample, np.random.default_rng(seed))

    def find_leaf(point) -> int:
        node = 1
        while node < len(tree["cuts"]) and tree["cuts"][node] < np.inf:
            node = 2 * node + int(point[tree["features"][node]] > tree["cuts"][node])
        return node

    leaves = [find_leaf(point) for point in sample]
    expected = [
        node.bit_length() - 1 + expected_path_length(leaves.count(node))
        for node in leaves
    ]
    lengths = path_lengths(sample, tree["features"], tree["cuts"], tree["lengths"])
    assert lengths.tolist() == expected
    assert (
        tree["depth"] + 1 <= tree["n_leaves"] == len(set(leaves)) <= 2 ** tree["depth"]
    )
    assert tree["depth"] <= math.ceil(math.log2(len(rows)))


def test_outlier_scores_lowest_and_incomplete_row_scores_null(spark):
    rows = [
        {"generation_mw": 100.0, "temperature": 80.0},
        {"load_mw": math.nan},
        *cluster(100),
    ]
    readings = make_input_df(spark, "grid_telemetry", rows)
    detector, _ = anomaly.fit(readings)
    assert (detector.n_train, set(detector.trees["n_samples"].to_pylist())) == (
        101,
        {101},
    )
    scored = detector.score(readings)
    incomplete, outlier, *_ = values(scored, "anomaly_score", "row_id", "is_anomaly")
    assert incomplete == (None, 2, False)
    assert outlier[1:] == (1, True)
    grand_total = flag_rate(scored, "is_anomaly").where("grid_id IS NULL")
    assert values(grand_total, "n_rows", "n_flagged") == [(102, 10)]


def test_seeded_forest_is_independent_of_partitioning(spark, empty_dir, tmp_path):
    readings = make_input_df(spark, "grid_telemetry", cluster(3000))
    config = anomaly.ForestConfig(trees=5, sample_size=32)
    detector, _ = anomaly.fit(readings, settings=config)
    detector.save(spark, str(tmp_path))
    assert detector.trees["n_samples"].to_pylist() == [32] * 5
    assert anomaly.fit(readings.repartition(3), settings=config)[0] == detector
    loaded = anomaly.AnomalyDetector.load(spark, str(tmp_path))
    assert values(loaded.score(readings)) == values(detector.score(readings))
    assert (
        values(models.anomaly_detect(spark, empty_dir, model_dir=str(tmp_path))) == []
    )


def test_fewer_than_two_complete_rows_produce_no_trees_or_anomalies(spark, tmp_path):
    readings = make_input_df(spark, "grid_telemetry", [{}, {"temperature": None}])
    assert values(anomaly.fit(readings)[0].save(spark, str(tmp_path))) == []
    scored = anomaly.AnomalyDetector.load(spark, str(tmp_path)).score(readings)
    assert values(scored, "anomaly_score", "is_anomaly") == [(None, False)] * 2


def test_flags_most_anomalous_ten_percent_of_sample(spark, sample_dir, tmp_path):
    trees = models.anomaly_fit(spark, sample_dir, model_dir=str(tmp_path)).toPandas()
    assert sorted(trees.tree_id) == list(range(100)) and (trees.n_samples == 256).all()
    assert (
        trees.threshold.between(-1, 0).all()
        and trees.flagged_share.between(0.09, 0.11).all()
    )

    anomalies = values(models.anomaly_detect(spark, sample_dir))
    assert anomalies == values(
        models.anomaly_detect(spark, sample_dir, model_dir=str(tmp_path))
    )
    complete = anomaly.filter_complete_readings(
        read_table(spark, sample_dir, "grid_telemetry")
    )
    features = (
        complete.select("row_id", *anomaly.FEATURES).toPandas().set_index("row_id")
    )
    is_flagged = features.index.isin([row[0] for row in anomalies])
    max_abs_zscore = ((features - features.mean()) / features.std()).abs().max(axis=1)
    assert is_flagged.mean() == pytest.approx(trees.flagged_share[0])
    assert is_flagged[max_abs_zscore > 6].mean() >= 0.7
    assert is_flagged[max_abs_zscore < 1].mean() < 0.01


def test_anomalies_have_higher_outage_rate(spark, sample_dir):
    lifts = records(models.anomaly_outage_lift(spark, sample_dir))
    groups = {row["is_anomaly"]: row for row in lifts}
    anomalous, normal = groups[True], groups[False]
    n_rows = anomalous["n_rows"] + normal["n_rows"]
    assert 0.08 <= anomalous["n_rows"] / n_rows <= 0.12
    assert (
        anomalous["overall_rate"]
        == (anomalous["n_outages"] + normal["n_outages"]) / n_rows
    )
    assert anomalous["lift"] > 1.2 and normal["lift"] < 1
