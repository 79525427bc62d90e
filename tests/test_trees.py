"""Tests for vectorized tree evaluation. All readings and trees are synthetic."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from gridlens.models.outage import BoostingConfig, OutageModel
from gridlens.models.trees import Tree, predict_leaves
from tests.test_boosting import FEATURES, readings


def make_full_tree(depth: int, rng) -> Tree:
    nodes = np.arange(2 ** (depth + 1) - 1)
    children = np.where(nodes[:, None] < 2**depth - 1, 2 * nodes[:, None] + [1, 2], -1)
    conditions = rng.integers(0, 3, (2, len(nodes)))
    return Tree(
        conditions[0],
        conditions[1].astype(float),
        children,
        rng.normal(size=len(nodes)),
    )


@pytest.mark.parametrize("depth", [0, 1, 9])
def test_predict_leaves_matches_row_by_row_traversal(depth):
    rng = np.random.default_rng(depth)
    tree = make_full_tree(depth, rng)
    features = rng.integers(0, 4, (3, 101)).astype(float)

    def find_leaf(row, node=0):
        child = tree.children[node, int(row[tree.feature[node]] > tree.threshold[node])]
        return node if child < 0 else find_leaf(row, child)

    (leaf_ids,) = predict_leaves([tree], features)
    assert leaf_ids.tolist() == list(map(find_leaf, features.T))


@pytest.mark.parametrize("partitions", [1, 2])
def test_log_loss_matches_mllib_without_calling_evaluate_each_iteration(
    spark, monkeypatch, partitions
):
    df = readings(spark, 1_000)
    model = OutageModel.fit(
        df, BoostingConfig(rounds=3, max_depth=3, partitions=partitions), FEATURES
    )
    eval_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)
    eval_df = eval_df.withColumns({"label": F.col("outage_24h"), "weight": F.lit(1.0)})
    # MLlib defines its log loss as twice the negative log likelihood.
    expected = np.array(model._trees.evaluateEachIteration(eval_df)) / 2
    monkeypatch.delattr(GBTClassificationModel, "evaluateEachIteration")
    assert np.allclose(model.log_loss_by_round(df), expected, rtol=0, atol=1e-12)
