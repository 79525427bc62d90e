"""Row numbers and running aggregates for groups too large for a single task.

A standard window sends an entire group to one task. Here, rows are range-partitioned, sorted and
split into slices of at most about a million rows. Window functions run within each slice, and one
summary row per group and slice carries the result across slice boundaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.joins import join_lookup
from gridlens.storage.scratch import materialize

# Columns added by sort_into_slices. Both increase monotonically with the sort order.
SEQ = "_seq"
SLICE = "_slice"
SLICE_BITS = 20


def sort_into_slices(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort rows globally and add the ``SEQ`` and ``SLICE`` columns.

    ``order`` must list the group keys followed by columns that break all ties. The result is
    materialized because range boundaries are sampled and could differ between evaluations.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered_df = materialize(
        sorted_df.withColumn(SEQ, F.monotonically_increasing_id())
    )
    return numbered_df.withColumn(SLICE, F.shiftright(SEQ, SLICE_BITS))


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group, in the given order."""
    sliced = sort_into_slices(df, *keys, *order)
    slice_stats = sliced.groupBy(*keys, SLICE).agg(
        F.count("*").alias("n"), F.max(SEQ).alias("last")
    )
    running_count = F.sum("n").over(Window.partitionBy(*keys).orderBy(SLICE))
    offsets = slice_stats.select(
        *keys, SLICE, (running_count - F.col("last")).alias("_shift")
    )
    return (
        join_lookup(sliced, offsets, [*keys, SLICE])
        .withColumn(name, F.col(SEQ) + F.col("_shift"))
        .drop(SEQ, SLICE, "_shift")
    )


def with_prior_max(
    sliced: DataFrame, keys: Sequence[str], name: str, value: Column
) -> DataFrame:
    """Add the maximum ``value`` over the group's preceding rows, or null if there is none."""
    return _with_prefix_aggregate(
        sliced, keys, name, value, F.max(value), F.max, F.greatest
    )


def with_prior_sum(
    sliced: DataFrame, keys: Sequence[str], name: str, value: Column
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows, or 0 for its first row."""

    def null_safe_add(within_slice: Column, carry: Column) -> Column:
        return F.coalesce(within_slice, F.lit(0)) + F.coalesce(carry, F.lit(0))

    return _with_prefix_aggregate(
        sliced, keys, name, value, F.sum(value), F.sum, null_safe_add
    )


def with_previous(
    sliced: DataFrame, keys: Sequence[str], name: str, value: Column
) -> DataFrame:
    """Add the last non-null ``value`` from the group's preceding rows."""

    def last_non_null(column: Column) -> Column:
        return F.last(column, ignorenulls=True)

    slice_last = F.max_by(value, F.when(value.isNotNull(), F.col(SEQ)))
    return _with_prefix_aggregate(
        sliced, keys, name, value, slice_last, last_non_null, F.coalesce
    )


def _with_prefix_aggregate(
    sliced: DataFrame,
    keys: Sequence[str],
    name: str,
    value: Column,
    slice_agg: Column,
    agg_fn: Callable[[Column], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    prior_slices_agg = agg_fn(F.col("_total")).over(
        preceding.partitionBy(*keys).orderBy(SLICE)
    )
    # Only a slice's first group can span earlier slices, so each slice has at most one carry row.
    carries = (
        sliced.groupBy(*keys, SLICE)
        .agg(slice_agg.alias("_total"))
        .select(*keys, SLICE, prior_slices_agg.alias("_carry"))
        .filter(F.col("_carry").isNotNull())
    )
    within_slice = agg_fn(value).over(preceding.partitionBy(*keys, SLICE).orderBy(SEQ))
    return (
        join_lookup(sliced, carries, [*keys, SLICE])
        .withColumn(name, combine_fn(within_slice, F.col("_carry")))
        .drop("_carry")
    )


def asc_sort_keys(value: str, tiebreaker: str) -> list[Column]:
    """Return ascending sort keys that put the lowest value first and nulls last."""
    return [F.col(value).isNull(), F.col(value), F.col(tiebreaker)]


def desc_sort_keys(value: str, tiebreaker: str) -> list[Column]:
    """Return ascending sort keys that put the highest value first and nulls last."""
    return [F.col(value).isNull(), -F.col(value), F.col(tiebreaker)]


def top(df: DataFrame, order: Sequence[Column], count: int) -> DataFrame:
    """Return one row whose ``top`` array holds the first ``count`` rows by ascending sort keys."""
    keyed_row = F.struct(
        F.struct(*order).alias("order"), F.struct(*df.columns).alias("row")
    )
    top_rows = df.orderBy(*order).limit(count)
    return top_rows.agg(
        F.sort_array(F.collect_list(keyed_row)).getField("row").alias("top")
    )
