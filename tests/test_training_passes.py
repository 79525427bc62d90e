"""Tests for shuffling and tree traversal during training. All data is synthetic."""

import numpy as np
import pytest

from gridlens.models import binning, histograms
from gridlens.models.boosting import BoostingConfig, train_boosted_trees


@pytest.mark.parametrize("n_sampled", [100, 1_000])
def test_training_shuffles_input_once(spark, monkeypatch, n_sampled):
    monkeypatch.setattr(binning, "ROWS_FOR_EDGES", n_sampled)
    n_read = spark.sparkContext.accumulator(0)

    def make_counted_row(row_id: int) -> tuple:
        n_read.add(1)
        return row_id, float(row_id % 10), row_id % 2

    df = (
        spark.sparkContext.range(400)
        .map(make_counted_row)
        .toDF("row_id long, a double, label int")
    )
    train_df = df.repartition(2, "row_id").sortWithinPartitions("row_id").drop("row_id")
    train_boosted_trees(
        train_df, 400, 200, BoostingConfig(rounds=1, max_depth=1, partitions=2)
    )
    assert n_read.value == 400


@pytest.mark.parametrize("n_splits", [0, 1, 63, 300])
def test_assigns_rows_to_leaves_without_per_node_bitmaps(monkeypatch, n_splits):
    rng = np.random.default_rng(n_splits)
    bins = rng.integers(0, 32, (20, 501), np.uint8)
    conditions = rng.integers([0, 8], [20, 24], (n_splits, 2)).tolist()
    splits = [
        (node, *condition, 2 * node + 1) for node, condition in enumerate(conditions)
    ]
    node_values = rng.normal(size=2 * n_splits + 1).tolist()
    margins = rng.normal(size=501)

    def get_leaf_value(row: np.ndarray, node: int = 0) -> float:
        while node < n_splits:
            _, feature, threshold_bin, left_child = splits[node]
            node = left_child + int(row[feature] > threshold_bin)
        return node_values[node]

    monkeypatch.delattr(np, "packbits")
    entry = (bins, np.ones(501, np.int8), (0, 0)), (
        margins,
        np.zeros((1, 63), np.uint8),
    )
    _, (updated_margins, _) = histograms.with_tree(entry, splits, node_values)
    assert (updated_margins == margins + list(map(get_leaf_value, bins.T))).all()
