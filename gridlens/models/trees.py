"""Array representation of a fitted tree ensemble, for vectorized batch inference on executors."""

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.tasks import register_pickle_by_value
from gridlens.models.binning import ROWS_PER_BLOCK, rebatch_as_arrays
from gridlens.models.histograms import keep_freed_memory, decode_node_ids

register_pickle_by_value(__name__)


class Tree(NamedTuple):
    """Node arrays for one tree, with parents before children. A leaf's child indices are -1."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    log_odds: np.ndarray


def read_trees(spark: SparkSession, folder: str) -> list[Tree]:
    """Load a saved MLlib ensemble's trees onto the driver; its hyperparameters bound their size."""
    weights = spark.read.parquet(f"{folder}/treesMetadata").toDF(
        "treeID", "settings", "weight"
    )
    nodes = (
        spark.read.parquet(f"{folder}/data")
        .join(weights, "treeID")
        .select(
            "treeID",
            *(f"nodeData.{name}" for name in ("id", "leftChild", "rightChild")),
            F.col("nodeData.split.featureIndex").alias("feature"),
            F.get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
            # MLlib's weighted tree predictions sum to half the log-odds.
            (2 * F.col("weight") * F.col("nodeData.prediction")).alias("log_odds"),
        )
        .toArrow()
        .to_pandas()
        .sort_values("id")
    )
    fields = ("feature", "threshold", ["leftChild", "rightChild"], "log_odds")
    nodes_by_tree = nodes.groupby("treeID")
    return [
        Tree(*(tree[field].to_numpy() for field in fields)) for _, tree in nodes_by_tree
    ]


def predict_leaves(
    trees: Sequence[Tree], features: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield the leaf index of every row, one array per tree.

    The trees use few distinct thresholds, so each split condition is evaluated once and cached.
    Each tree is then traversed level by level, with the rows at each node stored as a bitmap.
    """

    @cache
    def evaluate_split(feature: int, threshold: float) -> np.ndarray:
        return np.packbits(features[feature] <= threshold)

    keep_freed_memory()
    n_rows = len(features[0])
    for tree in trees:
        node_masks = np.full((len(tree.children), (n_rows + 7) // 8), 255, np.uint8)
        is_internal = tree.children[:, 0] >= 0
        nodes = np.array([0])
        while len(nodes := nodes[is_internal[nodes]]):
            split_masks = map(
                evaluate_split,
                tree.feature[nodes].tolist(),
                tree.threshold[nodes].tolist(),
            )
            parent_masks = node_masks[nodes]
            nodes = tree.children[nodes].T.ravel()
            left_masks = parent_masks & np.array(list(split_masks))
            node_masks[nodes] = np.concatenate([left_masks, parent_masks ^ left_masks])
        yield decode_node_ids(
            np.flatnonzero(~is_internal), node_masks[~is_internal], n_rows
        )


def log_odds(trees: Sequence[Tree], features: Sequence[Column]) -> Column:
    """Sum the log-odds of all trees for each row. Features must be non-null doubles."""
    names = [f"feature_{i}" for i in range(len(features))]

    @F.arrow_udf("double")
    def sum_trees(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        # With a single input column, Spark passes an array instead of a tuple.
        columns = (list(batch) if len(names) > 1 else [batch] for batch in batches)
        record_batches = (pa.record_batch(arrays, names) for arrays in columns)
        for block in rebatch_as_arrays(ROWS_PER_BLOCK, record_batches):
            total = np.zeros(len(block[0]))
            for tree, leaf_ids in zip(trees, predict_leaves(trees, block)):
                total += tree.log_odds.take(leaf_ids)
            yield pa.array(total)

    return sum_trees(*features)


def log_loss_by_round(trees: Sequence[Tree], df: DataFrame) -> list[float]:
    """Return the mean log loss after each boosting round.

    ``df`` must contain finite feature columns followed by a 0/1 label column.
    """

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(trees))
        n_rows = np.zeros(len(trees), np.int64)
        for *features, labels in rebatch_as_arrays(ROWS_PER_BLOCK, batches):
            if not np.isin(labels, (0, 1)).all():
                raise ValueError("The log loss needs a label of 0 or 1 in every row.")
            signs = np.where(labels > 0, -1.0, 1.0)
            neg_margins = np.zeros(len(labels))
            for i, leaf_ids in enumerate(predict_leaves(trees, features)):
                neg_margins += signs * trees[i].log_odds.take(leaf_ids)
                totals[i] += (
                    neg_margins.clip(0) + np.log1p(np.exp(-abs(neg_margins)))
                ).sum()
            n_rows += len(labels)
        yield pa.record_batch(
            {"tree": np.arange(len(trees)), "total": totals, "n_rows": n_rows}
        )

    mean_loss = F.coalesce(F.try_divide(F.sum("total"), F.sum("n_rows")), F.lit(np.nan))
    partial_sums = df.mapInArrow(sum_losses, "tree bigint, total double, n_rows bigint")
    return [
        loss
        for _, loss in sorted(partial_sums.groupBy("tree").agg(mean_loss).collect())
    ]
