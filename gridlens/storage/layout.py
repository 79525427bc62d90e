"""Partition layout for large store commits, and partition pruning for readers.

Rows are stored under paths like ``metric=demand_mw/period=2024-03``. A period is a prefix of the
UTC date: the coarsest of century (``20``), decade, year, month or day that fits in a partition. A
yearly indicator thus gets one or two partitions and half-hourly demand one per day, avoiding small
files in both cases. Both are real partition columns, so Spark can prune on them in any query.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.operators.joins import join_lookup
from gridlens.storage.files import StoragePath
from gridlens.storage.scratch import materialize

PARTITION_COLUMNS = ("metric", "period")
ROWS_PER_FOLDER = 4_000_000
# ISO date prefix length for each period granularity.
CENTURY, DECADE, YEAR, MONTH, DAY = 2, 3, 4, 7, 10
FIRST_DAY, LAST_DAY = "0001-01-01", "9999-12-31"
# Sorts after every date character, so a period's dates fall between period and period + PERIOD_END.
PERIOD_END = "~"
# The most frequent metrics get their own partition if their names stay distinct on every file
# system. The rest share one partition and store their name in a data column.
PLAIN_NAME = r"\A[a-z0-9_]{1,64}\z"
MAX_METRIC_FOLDERS = 500
SHARED_FOLDER = "all-others"
SHARED_NAME = "other_metric"


class PartitionFilter:
    """Selects the part of the store to read. This base implementation matches everything."""

    def needs_all_of(self, metric: str | None) -> bool:
        """Return whether all dates of a metric are needed. ``None`` means any metric."""
        return True

    def meets(self, metric: str | None, first_day: str, last_day: str) -> bool:
        """Return whether the filter may match rows of the metric in this date range."""
        return True

    def periods(self) -> Column:
        """Return a predicate on the ``period`` column that every required row satisfies."""
        return F.lit(True)

    def rows(self) -> Column:
        """Return a predicate on observation columns that every required row satisfies."""
        return F.lit(True)


def format_utc_date(timestamp: Column | str) -> Column:
    """Format the UTC date as a chronologically sortable string, clamped to four-digit years."""
    min_date, max_date = (F.lit(day).cast("date") for day in (FIRST_DAY, LAST_DAY))
    return F.least(F.greatest(utc.day(timestamp), min_date), max_date).cast("string")


def assign_partitions(
    df: DataFrame, sizing_df: DataFrame, rows_per_folder: int | None = None
) -> DataFrame:
    """Assign ``PARTITION_COLUMNS`` to observations and rebalance the rows by partition.

    Periods are sized from ``sizing_df``, a superset of ``df`` that may be cheaper to read.
    A single day that exceeds the target partition size is still written by multiple tasks.
    """
    month = F.left(format_utc_date("timestamp"), F.lit(MONTH))
    monthly_counts = materialize(
        sizing_df.groupBy("metric", month.alias("month")).count()
    )
    safe_metric_counts = (
        monthly_counts.filter(F.col("metric").rlike(PLAIN_NAME))
        .groupBy("metric")
        .sum("count")
    )
    top_metrics = safe_metric_counts.orderBy(F.desc("sum(count)"), "metric").take(
        MAX_METRIC_FOLDERS
    )
    has_own_partition = F.col("metric").isin([row.metric for row in top_metrics])
    metric_partition = F.when(has_own_partition, F.col("metric")).otherwise(
        SHARED_FOLDER
    )

    def get_length_if_fits(length: int) -> Column:
        n_rows = F.sum("count").over(
            Window.partitionBy("metric", F.left("month", F.lit(length)))
        )
        return F.when(n_rows <= (rows_per_folder or ROWS_PER_FOLDER), length)

    prefix_length = F.coalesce(
        *map(get_length_if_fits, (CENTURY, DECADE, YEAR, MONTH)), F.lit(DAY)
    )
    prefix_lengths = (
        monthly_counts.groupBy(metric_partition.alias("metric"), "month")
        .agg(F.sum("count").alias("count"))
        .select("metric", "month", prefix_length.alias("length"))
    )
    keyed_df = df.withColumns(
        {
            "metric": metric_partition,
            SHARED_NAME: F.when(~has_own_partition, F.col("metric")),
            "month": month,
        }
    )
    return (
        join_lookup(keyed_df, prefix_lengths, ["metric", "month"])
        .withColumn("period", F.left(format_utc_date("timestamp"), "length"))
        .drop("month", "length")
        .hint("rebalance", *PARTITION_COLUMNS)
    )


def scan_partitions(
    spark: SparkSession, root: str, schema: str, reach: PartitionFilter
) -> list[DataFrame]:
    """Return scans of a commit's partitions that match ``reach``, including the ``period`` column.

    Pruned partitions are never listed or opened.
    """

    def scan(paths: Sequence[str]) -> DataFrame:
        reader = spark.read.schema(f"{schema}, {SHARED_NAME} string, period string")
        return reader.option("basePath", root).parquet(*paths).filter(reach.periods())

    dedicated_paths, shared_paths = [], []
    for name in _list_partition_values(spark, root, "metric"):
        target_paths, metric = (
            (shared_paths, None) if name == SHARED_FOLDER else (dedicated_paths, name)
        )
        target_paths += _prune_partitions(spark, f"{root}/metric={name}", metric, reach)
    scans = [scan(dedicated_paths)] if dedicated_paths else []
    if shared_paths:
        scans.append(scan(shared_paths).withColumn("metric", F.col(SHARED_NAME)))
    return [df.drop(SHARED_NAME) for df in scans]


def _prune_partitions(
    spark: SparkSession, folder: str, metric: str | None, reach: PartitionFilter
) -> list[str]:
    if reach.needs_all_of(metric):
        return [folder]
    if not reach.meets(metric, FIRST_DAY, LAST_DAY):
        return []
    periods = _list_partition_values(spark, folder, "period")
    matching_periods = [
        period for period in periods if reach.meets(metric, period, period + PERIOD_END)
    ]
    return (
        [folder]
        if matching_periods == periods
        else [f"{folder}/period={period}" for period in matching_periods]
    )


def _list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    names = StoragePath(spark, folder).children()
    prefix = f"{column}="
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]
