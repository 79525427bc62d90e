"""Histogram-based gradient boosting on cached blocks of binned rows.

The algorithm and random sampling match MLlib's ``GBTClassifier``, and the result is an MLlib model.
MLlib caches several objects per row and scans every row at each tree level. Here a row takes about
20 bytes across a few arrays, and each level's job aggregates only the smaller child of each split.
The sibling's histogram is derived by subtraction from the parent's. Only histograms are collected.
The bins are cached once, and each round caches only the cumulative prediction for each row.
Sums are rounded differently than in MLlib, so ties between splits may be broken differently.
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Executor, ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat
from uuid import uuid4

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame, SparkSession

from gridlens.models import binning, histograms
from gridlens.models.histograms import EXTRA_WEIGHT, RESIDUALS, ROWS, SQUARES, Split
from gridlens.models.split import SEED
from gridlens.models.support import create_summary_df
from gridlens.storage.files import StoragePath
from gridlens.storage.scratch import new_scratch_path, scratch_scope, get_shared_dir

# Checkpoint the block states at this interval to truncate their lineage.
ROUNDS_PER_CHECKPOINT = 20
# A task must load all subsample masks to get its own, so it extracts several rounds at once.
ROUNDS_PER_DRAW = 10
# Number of feature subsets per tree to prefetch from the JVM while the rows are being binned.
CHOICES_AHEAD = 63
# Residual variance below this threshold is treated as rounding error.
MIN_VARIANCE = 1e-10


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters. The objective is always log loss."""

    rounds: int = 200
    max_depth: int = 6
    rate: float = 0.1
    row_share: float = 0.8
    feature_share: float = 0.8
    positive_weight: int = 1
    min_leaf_rows: int = 20
    seed: int = SEED
    test_share: float = 0.2
    # Rows are subsampled per partition, so the partition count affects the model. The default
    # depends only on the row count, never on the cluster.
    partitions: int | None = None
    # Whether to include labelled readings with missing features in the train and test sets.
    incomplete_rows: bool = False

    def __post_init__(self):
        if not all(
            0 < value <= 1 for value in (self.rate, self.row_share, self.feature_share)
        ):
            raise ValueError(
                f"The rate and the shares must be above 0 and at most 1: {self}"
            )
        if min(self.rounds, self.min_leaf_rows) < 1:
            raise ValueError(
                f"There must be at least one round and one row per leaf: {self}"
            )
        if min(self.max_depth, self.positive_weight) < 0:
            raise ValueError(f"The depth and the weight must not be negative: {self}")

    def tree_weight(self, number: int) -> float:
        """Return 1.0 for the first tree (fit to labels), else the learning rate (residual fits)."""
        return float(self.rate) if number else 1.0


@dataclass
class Node:
    """A tree node with its sampled row count, weight, mean residual and split (if not a leaf)."""

    n_rows: int
    weight: float
    prediction: float
    gain: float = -1.0
    feature: int = -1
    last_bin: int = -1
    left: int = -1


def train_boosted_trees(
    examples: DataFrame, n_rows: int, n_positive: int, settings: BoostingConfig
) -> GBTClassificationModel:
    """Train a GBT classifier on finite feature columns followed by a 0/1 label column.

    ``examples`` must have ``settings.partitions`` partitions and a deterministic row order.
    """
    spark = examples.sparkSession
    pos_weight = settings.positive_weight
    get_shared_dir(spark)
    examples, sample = binning.with_sample(examples, n_rows, settings.seed)
    edges = binning.compute_bin_edges(sample, n_rows, n_positive, pos_weight)
    bins_per_feature = [max(2, 1 + len(feature_edges)) for feature_edges in edges]
    shape = (len(bins_per_feature), max(bins_per_feature))
    # Residuals are bounded by 4, so at this fixed-point scale the sum of squares fits in 63 bits.
    scale = 2.0 ** (62 - math.ceil(math.log2(16 * n_rows * max(pos_weight, 1))))

    def compute_histograms(
        rdd: RDD, splits: Sequence[Split], nodes: Sequence[int]
    ) -> np.ndarray:
        kwargs = {"splits": splits, "nodes": nodes, "widths": bins_per_feature}
        aggregate_fn = partial(
            histograms.tally, **kwargs, positive_weight=pos_weight, scale=scale
        )
        return histograms.add_up(rdd.mapPartitions(aggregate_fn).collect(), shape)

    blocks = _cache_unbatched(
        binning.build_binned_blocks(examples, edges, n_rows, settings.partitions)
    )
    train_rdd = blocks.map(lambda block: (block, (None, None)))
    cached = []
    checkpoints = []
    trees = []
    fetcher = ThreadPoolExecutor(1)
    rounds = range(settings.rounds)
    try:
        subsets = [
            _prefetch_feature_subsets(spark, fetcher, len(edges), settings, n)
            for n in rounds
        ]
        masks = _broadcast_subsample_masks(spark, blocks, settings)
        for i in rounds:
            if i % ROUNDS_PER_DRAW == 0:
                tree_ids = rounds[i:][:ROUNDS_PER_DRAW]
                train_rdd = train_rdd.map(
                    partial(histograms.with_draw, draws=masks, numbers=tree_ids)
                )
            cached.append(states := _cache_unbatched(train_rdd.values()))
            if i and i % ROUNDS_PER_CHECKPOINT == 0:
                states.checkpoint()
                checkpoints.append(states)
            train_rdd = blocks.zip(states)
            trees.append(
                _grow(
                    partial(compute_histograms, train_rdd), subsets[i], scale, settings
                )
            )
            _release_storage(spark, cached[:-1], checkpoints[:-1])
            cached, checkpoints = cached[-1:], checkpoints[-1:]
            deltas = [settings.tree_weight(i) * node.prediction for node in trees[-1]]
            apply_tree = partial(
                histograms.with_tree, splits=_get_splits(trees[-1]), steps=deltas
            )
            train_rdd = train_rdd.map(apply_tree)
        masks.destroy()
    finally:
        fetcher.shutdown(cancel_futures=True)
        _release_storage(spark, [blocks, *cached], checkpoints)
    return _to_mllib_model(spark, trees, edges, settings)


def _cache_unbatched(rdd: RDD) -> RDD:
    """Cache an RDD with a batch size of 1, so ``zip`` does not rebatch both sides in every job.

    The elements are already pickled, so the JVM stores them as is to avoid deserializing per job.
    """
    serializer = BatchedSerializer(CPickleSerializer(), 1)
    return rdd._reserialize(serializer).persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _broadcast_subsample_masks(
    spark: SparkSession, blocks: RDD, settings: BoostingConfig
) -> Broadcast:
    n_masks = settings.rounds + settings.partitions
    mask_len = blocks.map(histograms.end).max()
    masks = binning.build_subsample_masks(
        spark, n_masks, mask_len, settings.row_share, settings.seed
    )
    return spark.sparkContext.broadcast(masks)


def _release_storage(
    spark: SparkSession, cached: Sequence[RDD], checkpoints: Sequence[RDD]
) -> None:
    for rdd in cached:
        rdd.unpersist()
    for rdd in checkpoints:
        if checkpoint_dir := rdd.getCheckpointFile():
            StoragePath(spark, checkpoint_dir).remove()


def _prefetch_feature_subsets(
    spark: SparkSession,
    fetcher: Executor,
    n_features: int,
    settings: BoostingConfig,
    number: int,
) -> Iterator[list[int]]:
    subsets = _sample_feature_subsets(
        spark, n_features, settings.feature_share, settings.seed + number
    )
    return _fetched_ahead(fetcher, subsets, min(2**settings.max_depth, CHOICES_AHEAD))


def _sample_feature_subsets(
    spark: SparkSession, n_features: int, share: float, seed: int
) -> Iterator[list[int]]:
    """Yield a reservoir sample of candidate split features for each successive node."""
    subset_size = math.ceil(share * n_features)
    if subset_size == n_features:
        yield from repeat(list(range(subset_size)))
    seed_rng = getattr(spark._jvm, "java.util.Random")(seed)
    rng = binning.get_jvm_rng_class(spark)(seed)
    while True:
        rng.setSeed(seed_rng.nextLong())
        reservoir = list(range(subset_size))
        for feature in range(subset_size, n_features):
            if (index := int(rng.nextDouble() * (feature + 1))) < subset_size:
                reservoir[index] = feature
        yield reservoir


def _fetched_ahead(fetcher: Executor, items: Iterator, count: int) -> Iterator:
    """Wrap an iterator, eagerly prefetching its first ``count`` items on a background thread."""
    future = fetcher.submit(list, islice(items, count))

    def iter_items() -> Iterator:
        yield from future.result()
        yield from items

    return iter_items()


def _grow(
    compute_histograms: Callable[[Sequence[Split], Sequence[int]], np.ndarray],
    subsets: Iterator[list[int]],
    scale: float,
    settings: BoostingConfig,
) -> list[Node]:
    """Fit a regression tree to the residuals, one Spark job per level. Parents precede children."""
    (root_histogram,) = compute_histograms([], [0])
    tree = [_build_node(root_histogram[:, 0].sum(axis=1), scale)]
    level = {0: root_histogram}
    for depth in range(1, settings.max_depth + 1):
        parents = []
        for node_id, histogram in level.items():
            node = tree[node_id]
            mean_square = histogram[SQUARES, 0, 0] / scale / (node.weight or 1)
            if mean_square - node.prediction**2 < MIN_VARIANCE:
                continue
            if children := _split_node(
                node, histogram, next(subsets), scale, settings.min_leaf_rows
            ):
                node.left = len(tree)
                tree += children
                parents.append(
                    (histogram, node.left, children[1].n_rows < children[0].n_rows)
                )
        if depth == settings.max_depth or not parents:
            break
        smaller = compute_histograms(
            _get_splits(tree), [left + side for _, left, side in parents]
        )
        next_level = {}
        for (parent, left, side), child in zip(parents, smaller):
            next_level[left + side], next_level[left + 1 - side] = child, parent - child
        # Sample features for the most recently added node first, to match MLlib.
        level = {
            node_id: next_level[node_id] for node_id in sorted(next_level, reverse=True)
        }
    return tree


def _split_node(
    node: Node, histogram: np.ndarray, features: list[int], scale: float, min_rows: int
) -> list[Node]:
    """Set the node's best split by variance reduction and return its children, or [] if none."""
    # Histogram subtraction can leave rounding error in empty bins. Zero it so it cannot break ties.
    bin_stats = histogram[:, features] * (histogram[ROWS, features] > 0)
    left_stats = bin_stats.cumsum(axis=2)
    child_stats = np.stack([left_stats, left_stats[:, :, -1:] - left_stats], axis=1)
    weights = child_stats[ROWS] + child_stats[EXTRA_WEIGHT] / scale
    means = child_stats[RESIDUALS] / scale / np.where(weights > 0, weights, 1)
    gains = weights[0] * weights[1] * ((means[0] - means[1]) / node.weight) ** 2
    gains[child_stats[ROWS].min(axis=0) < min_rows] = 0
    best_index, last_bin = divmod(int(gains.argmax()), gains.shape[1])
    if gains[best_index, last_bin] <= 0:
        return []
    node.gain, node.feature, node.last_bin = (
        float(gains.max()),
        features[best_index],
        last_bin,
    )
    return [
        _build_node(child_stats[:, side, best_index, last_bin], scale)
        for side in (0, 1)
    ]


def _build_node(stats: np.ndarray, scale: float) -> Node:
    stats = stats.tolist()
    weight = stats[ROWS] + stats[EXTRA_WEIGHT] / scale
    return Node(stats[ROWS], weight, stats[RESIDUALS] / scale / (weight or 1))


def _get_splits(tree: Sequence[Node]) -> list[Split]:
    internal_nodes = (
        (node_id, node) for node_id, node in enumerate(tree) if node.left >= 0
    )
    return [
        (node_id, node.feature, node.last_bin, node.left)
        for node_id, node in internal_nodes
    ]


def _to_mllib_model(
    spark: SparkSession,
    trees: list[list[Node]],
    edges: list[np.ndarray],
    settings: BoostingConfig,
) -> GBTClassificationModel:
    """Write the trees in MLlib's model format and load them. Impurity is unused and set to NaN."""

    def build_metadata(class_name: str, **extra: int) -> str:
        base = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": f"trees_{uuid4().hex}",
        }
        param_map = {
            "impurity": "variance",
            "maxDepth": settings.max_depth,
            "seed": settings.seed,
        }
        params = {"paramMap": param_map, "defaultParamMap": {}}
        return json.dumps(
            {"class": f"org.apache.spark.ml.{class_name}"} | base | params | extra
        )

    def serialize_node(number: int, node: Node) -> dict:
        is_leaf = node.left < 0
        threshold = [] if is_leaf else [edges[node.feature][node.last_bin]]
        return {
            "id": number,
            "prediction": node.prediction,
            "impurity": math.nan,
            "impurityStats": [node.weight, node.weight * node.prediction, math.nan],
            "rawCount": node.n_rows,
            "gain": node.gain,
            "leftChild": node.left,
            "rightChild": -1 if is_leaf else node.left + 1,
            "split": {
                "featureIndex": node.feature,
                "leftCategoriesOrThreshold": threshold,
                "numCategories": -1,
            },
        }

    nodes_df = create_summary_df(
        spark,
        "treeID int, nodeData struct<id int, prediction double, impurity double, "
        "impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int, "
        "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, "
        "numCategories int>>",
        treeID=[tree_id for tree_id, tree in enumerate(trees) for _ in tree],
        nodeData=[
            serialize_node(*entry) for tree in trees for entry in enumerate(tree)
        ],
    )
    tree_metadata_df = create_summary_df(
        spark,
        "treeID int, metadata string, weights double",
        treeID=range(len(trees)),
        metadata=[
            build_metadata("regression.DecisionTreeRegressionModel") for _ in trees
        ],
        weights=[settings.tree_weight(tree_id) for tree_id in range(len(trees))],
    )
    model_dims = {"numFeatures": len(edges), "numTrees": len(trees)}
    with scratch_scope():
        model_dir = new_scratch_path(spark, "trees")
        model_metadata = build_metadata(
            "classification.GBTClassificationModel", **model_dims
        )
        StoragePath(spark, f"{model_dir}/metadata/part-00000").create(model_metadata)
        nodes_df.write.parquet(f"{model_dir}/data")
        tree_metadata_df.write.parquet(f"{model_dir}/treesMetadata")
        return GBTClassificationModel.load(model_dir)
