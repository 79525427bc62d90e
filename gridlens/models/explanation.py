"""Per-feature explanations of outage model predictions.

At each split on a reading's decision path, the change in mean prediction from parent to child is
attributed to the split feature, so a reading's contributions sum to its prediction. A feature's
effect is its contribution minus the mean contribution over all explained readings.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.numbers import all_finite
from gridlens.functions.tasks import register_pickle_by_value
from gridlens.models.support import find_latest_model_folder
from gridlens.models.trees import Tree, predict_leaves, read_trees
from gridlens.operators.telemetry import FEATURES
from gridlens.storage.scratch import materialize

register_pickle_by_value(__name__)

EFFECT_COLUMNS = {feature: f"{feature}_effect" for feature in FEATURES}


def load_trees(spark: SparkSession, path: str) -> list[Tree]:
    """Load the trees of the latest outage model under ``path``. Its settings bound their size."""
    return read_trees(spark, find_latest_model_folder(spark, path, "outage model"))


def explain(trees: list[Tree], df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the risk, baseline (mean) log-odds and feature effects for each complete row.

    The effects sum to the row's log-odds minus the baseline. ``main_driver`` is the feature with
    the largest positive effect, with ties broken by name, or null if no effect is positive.
    """
    node_contributions = list(map(_compute_node_contributions, trees))

    @F.arrow_udf("array<double>")
    def sum_contributions(*features: pa.Array) -> pa.Array:
        totals = np.zeros((len(features[0]), 1 + len(FEATURES)))
        for contributions, leaf_ids in zip(
            node_contributions, predict_leaves(trees, list(map(np.asarray, features)))
        ):
            totals += contributions.take(leaf_ids, axis=0)
        offsets = np.arange(len(totals) + 1, dtype=np.int32) * totals.shape[1]
        return pa.ListArray.from_arrays(offsets, totals.ravel())

    names = ["log_odds", *EFFECT_COLUMNS.values()]
    contributions_df = materialize(
        df.filter(all_finite(*FEATURES))
        .withColumn(
            "account",
            sum_contributions(*(F.col(name).cast("double") for name in FEATURES)),
        )
        .select(
            *passthrough_cols,
            *(F.col("account")[i].alias(name) for i, name in enumerate(names)),
        )
    )
    baseline, *means = (
        F.lit(mean).cast("double")
        for mean in contributions_df.agg(*map(F.avg, names)).first()
    )
    top_effect = F.least(
        *(
            F.struct(
                (-F.col(effect_col)).alias("fall"), F.lit(feature).alias("feature")
            )
            for feature, effect_col in EFFECT_COLUMNS.items()
        )
    )
    return contributions_df.select(
        *passthrough_cols,
        (1 / (1 + F.exp(-F.col("log_odds")))).alias("probability"),
        "log_odds",
        baseline.alias("base_log_odds"),
        *(
            (F.col(name) - mean).alias(name)
            for name, mean in zip(EFFECT_COLUMNS.values(), means)
        ),
    ).withColumn("main_driver", F.when(top_effect["fall"] < 0, top_effect["feature"]))


def _compute_node_contributions(tree: Tree) -> np.ndarray:
    """Return each node's log-odds, followed by the feature contributions along its path."""
    contributions = np.zeros((len(tree.children), len(FEATURES)))
    for parent in np.flatnonzero(tree.children[:, 0] >= 0):
        children = tree.children[parent]
        contributions[children] = contributions[parent]
        contributions[children, tree.feature[parent]] += (
            tree.log_odds[children] - tree.log_odds[parent]
        )
    return np.column_stack([tree.log_odds, contributions])
