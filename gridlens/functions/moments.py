"""Mergeable summary statistics: count, sum, sum of squared deviations, minimum and maximum.

Each day or micro-batch is aggregated to a partial summary, and these are merged later. Summaries
store squared deviations from their own mean rather than raw squares, which avoids catastrophic
cancellation when the variance is small relative to the mean.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from gridlens.functions.numbers import as_column

MOMENTS_TYPE = (
    "struct<n: bigint, total: double, squares: double, low: double, high: double>"
)


def aggregate_moments(value: Column | str) -> Column:
    """Aggregate a group's values into a struct of summary statistics."""
    return F.struct(
        F.count(value).alias("n"),
        F.sum(value).alias("total"),
        (F.var_pop(value) * F.count(value)).alias("squares"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )


def merge_moments(summary: Column | str, window: WindowSpec | None = None) -> Column:
    """Merge a small number of partial summaries over a group or window."""
    partial = as_column(summary)

    def apply_window(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    n = apply_window(F.sum(partial.n))
    total = apply_window(F.sum(partial.total))
    means = apply_window(
        F.collect_list(
            F.struct(partial.n.alias("n"), (partial.total / partial.n).alias("mean"))
        )
    )
    between_group_squares = F.aggregate(
        means, F.lit(0.0), lambda acc, x: acc + x.n * (x.mean - total / n) ** 2
    )
    return F.struct(
        n.alias("n"),
        total.alias("total"),
        (apply_window(F.sum(partial.squares)) + between_group_squares).alias("squares"),
        apply_window(F.min(partial.low)).alias("low"),
        apply_window(F.max(partial.high)).alias("high"),
    )


def volatility_columns(summary: Column | str) -> list[Column]:
    """Return count, mean, sample stddev, range and coefficient of variation for a summary in MW."""
    summary = as_column(summary)
    mean = summary.total / summary.n
    value_range = summary.high - summary.low
    stddev = F.when(
        value_range > 0, F.sqrt(summary.squares / (summary.n - 1))
    ).otherwise(0.0)
    return [
        summary.n.alias("n_observations"),
        mean.alias("mean_mw"),
        stddev.alias("std_mw"),
        value_range.alias("max_swing_mw"),
        F.try_divide(100 * stddev, mean).alias("cv_pct"),
    ]
