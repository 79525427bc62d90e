"""Sigma clipping: iteratively remove outliers from each group until none remain."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.numbers import is_finite
from gridlens.functions.tasks import register_pickle_by_value
from gridlens.operators.joins import join_lookup, union_by_name
from gridlens.storage.scratch import materialize

register_pickle_by_value(__name__)

# Groups up to this size are clipped in a single task; larger ones use distributed aggregations.
MAX_VALUES_PER_TASK = 1_000_000
RESULT_SCHEMA = "n_kept bigint, n_removed bigint, n_rounds int, mean double, std double"


def clip_outliers(values: DataFrame, key: str, n_sigma: float) -> DataFrame:
    """Return the kept and removed counts, number of rounds, and clipped mean and std per ``key``.

    ``values`` must contain the key and a finite ``value``. Each round removes all values strictly
    more than ``n_sigma`` sample standard deviations from the mean of the remaining values.
    """
    if n_sigma < 1:
        raise ValueError(
            "Clipping at less than one deviation could remove every value."
        )
    group_sizes = values.groupBy(key).agg(F.count("*").alias("n_values"))
    large_groups = materialize(
        group_sizes.where(F.col("n_values") > MAX_VALUES_PER_TASK)
    )
    if large_groups.isEmpty():
        return _clip_in_memory(values, key, n_sigma)
    small_stats = _clip_in_memory(
        join_lookup(values, large_groups, [key], "left_anti"), key, n_sigma
    )
    large_values = materialize(join_lookup(values, large_groups, [key], "left_semi"))
    return small_stats.unionByName(
        _clip_distributed(large_values, large_groups, key, n_sigma)
    )


def _clip(values: np.ndarray, n_sigma: float) -> tuple[int, int, int, float, float]:
    inliers, n_rounds = np.sort(values), 0
    while True:
        mean = inliers.mean()
        std = inliers.std(ddof=1) if inliers[0] < inliers[-1] else 0.0
        is_outlier = np.abs(inliers - mean) > n_sigma * std
        if std == 0 or not is_outlier.any():
            return len(inliers), len(values) - len(inliers), n_rounds, mean, std
        inliers = inliers[~is_outlier]
        n_rounds = n_rounds + 1


def _clip_in_memory(values: DataFrame, key: str, n_sigma: float) -> DataFrame:
    """Run all rounds in memory after a single shuffle. Each group must fit in one task."""

    @F.pandas_udf(RESULT_SCHEMA)
    def clip(groups: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_clip(group, n_sigma) for group in groups])

    grouped_df = values.groupBy(key).agg(F.collect_list("value").alias("values"))
    return grouped_df.select(key, F.inline(F.array(clip("values"))))


def _clip_distributed(
    values: DataFrame, group_sizes: DataFrame, key: str, n_sigma: float
) -> DataFrame:
    """Run one aggregation per round, tracking each group's inliers as a lower and upper bound."""
    mean = F.col("mean")
    threshold = n_sigma * F.col("std")
    has_outliers = (F.col("min") < mean - threshold) | (F.col("max") > mean + threshold)
    has_converged = ~(is_finite(threshold) & (threshold > 0) & has_outliers)
    std = F.when(F.min("value") < F.max("value"), F.stddev_samp("value")).otherwise(0.0)
    bounds = group_sizes.withColumns({"low": F.lit(-np.inf), "high": F.lit(np.inf)})
    results = []
    while not bounds.isEmpty():
        stats_df = materialize(
            join_lookup(values, bounds, [key], "inner")
            .where(F.col("value").between(F.col("low"), F.col("high")))
            .groupBy(key, "n_values")
            .agg(
                F.count("*").alias("n_kept"),
                F.avg("value").alias("mean"),
                std.alias("std"),
                F.min("value").alias("min"),
                F.max("value").alias("max"),
            )
        )
        results.append(
            stats_df.where(has_converged).withColumn("n_rounds", F.lit(len(results)))
        )
        bounds = stats_df.where(~has_converged).select(
            key,
            "n_values",
            F.greatest("min", mean - threshold).alias("low"),
            F.least("max", mean + threshold).alias("high"),
        )
    n_removed = F.col("n_values") - F.col("n_kept")
    return union_by_name(*results).select(
        key, "n_kept", n_removed.alias("n_removed"), "n_rounds", "mean", "std"
    )
