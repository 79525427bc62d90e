"""Profiling of the observation store: row counts, time ranges and distinct values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.numbers import finite_or_null
from gridlens.operators.joins import union_by_name
from gridlens.schema import OBSERVATION_TYPES

TEXT_COLUMNS = tuple(
    name for name, dtype in OBSERVATION_TYPES.items() if dtype == "string"
)
# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14


def _aggregate_by_country_and_source(observations: DataFrame) -> DataFrame:
    return observations.groupBy("country_code", "source").agg(
        F.count("*").alias("n_rows"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def store_summary(observations: DataFrame) -> DataFrame:
    """Return one row with the row count, time range and exact country and source counts."""
    return _aggregate_by_country_and_source(observations).agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("total_rows"),
        F.min("first_timestamp").alias("first_timestamp"),
        F.max("last_timestamp").alias("last_timestamp"),
        F.count_distinct("country_code").alias("n_countries"),
        F.count_distinct("source").alias("n_sources"),
    )


def rows_by_country(observations: DataFrame) -> DataFrame:
    """Count rows per country code."""
    return observations.groupBy("country_code").agg(F.count("*").alias("n_rows"))


def growth_by_country(observations: DataFrame, inserted: DataFrame) -> DataFrame:
    """Return total and inserted row counts, source count and time range per country."""
    totals = (
        _aggregate_by_country_and_source(observations)
        .groupBy("country_code")
        .agg(
            F.sum("n_rows").alias("total_rows"),
            F.count("source").alias("n_sources"),
            F.min("first_timestamp").alias("first_timestamp"),
            F.max("last_timestamp").alias("last_timestamp"),
        )
    )
    return totals.join(rows_by_country(inserted), "country_code", "left").select(
        "country_code",
        "total_rows",
        F.coalesce("n_rows", F.lit(0)).alias("inserted_rows"),
        "n_sources",
        "first_timestamp",
        "last_timestamp",
    )


def growth_by_feed(observations: DataFrame, inserted: DataFrame) -> DataFrame:
    """Return row count, latest timestamp, and inserted count and sum per metric and source."""
    stored_rows = observations.select("metric", "source", "timestamp")
    inserted_rows = inserted.select(
        "metric", "source", F.lit(True).alias("added"), "value"
    )
    return (
        union_by_name(stored_rows, inserted_rows)
        .groupBy("metric", "source")
        .agg(
            F.count("timestamp").alias("total_rows"),
            F.count("added").alias("inserted_rows"),
            F.sum(finite_or_null("value")).alias("inserted_value_sum"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )


def distinct_profile(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Return the frequency of each distinct value in the string columns, including null.

    ``n_distinct`` is the column's number of distinct non-null values.
    """
    frequencies = (
        df.unpivot([], list(columns), "column_name", "column_value")
        .groupBy("column_name", "column_value")
        .agg(F.count("*").alias("n_rows"))
    )
    # Reading n_rows keeps both branches on the same aggregate, so Spark scans and shuffles once.
    has_value = F.col("column_value").isNotNull() & (F.col("n_rows") > 0)
    distinct_counts = frequencies.groupBy("column_name").agg(
        F.count_if(has_value).alias("n_distinct")
    )
    return frequencies.join(F.broadcast(distinct_counts), "column_name")


def approx_profile(observations: DataFrame) -> DataFrame:
    """Return exact row counts and approximate country, series and timestamp counts per metric.

    The grand total row has a null metric. It merges the per-metric HyperLogLog sketches, so the
    store is scanned once.
    """
    distinct_keys = {
        "n_countries": F.xxhash64("country_code"),
        "n_timestamps": F.unix_micros("timestamp"),
        "n_series": F.xxhash64("country_code", "metric", "source"),
    }
    sketches = observations.groupBy("metric").agg(
        F.count("*").alias("n_rows"),
        *(
            F.hll_sketch_agg(key, SKETCH_BITS).alias(name)
            for name, key in distinct_keys.items()
        ),
    )
    grand_total = sketches.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *(F.hll_union_agg(name).alias(name) for name in distinct_keys),
    )
    estimates = {name: F.hll_sketch_estimate(name) for name in distinct_keys}
    return union_by_name(sketches, grand_total).withColumns(estimates)
