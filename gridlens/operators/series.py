"""Gap detection, interpolation and drop detection for stored time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.functions.numbers import is_finite
from gridlens.operators.crossings import find_first_crossings
from gridlens.operators.ordering import sort_into_slices, with_previous
from gridlens.operators.selection import filter_finite_metrics
from gridlens.schema import GENERATION

SERIES_KEYS = ("country_code", "metric", "source")
YEARLY_SOURCES = ("worldbank", "owid")
HALF_HOUR_SECONDS = 1800


def find_half_hourly_gaps(observations: DataFrame) -> DataFrame:
    """Find gaps of more than 30 minutes between consecutive values in half-hourly series.

    A gap cannot fit inside a half-hour slot, so each slot is first aggregated to its earliest and
    latest timestamp. This limits the window to 48 rows per series and day, regardless of sampling
    rate or duplicates.
    """
    is_half_hourly = (F.col("source") == "rte") | F.col("source").startswith("meter_")
    half_hours = 2 * utc.hours_between("last_before", "first_after")
    return (
        observations.filter(is_half_hourly & is_finite("value"))
        .groupBy(*SERIES_KEYS, utc.slot("timestamp", HALF_HOUR_SECONDS).alias("slot"))
        .agg(F.min("timestamp").alias("first_after"), F.max("timestamp").alias("last"))
        .withColumn(
            "last_before",
            F.lag("last").over(Window.partitionBy(*SERIES_KEYS).orderBy("slot")),
        )
        .filter(half_hours > 1)
        .select(*SERIES_KEYS, "last_before", "first_after")
        .withColumn("missing_slots", F.ceil(half_hours) - 1)
    )


def fill_missing_years(observations: DataFrame) -> DataFrame:
    """Return linearly interpolated rows for the missing years within each yearly series."""
    lead_expr = F.lead(F.struct("year", "value")).over(
        Window.partitionBy(*SERIES_KEYS).orderBy("year")
    )
    year = F.col("year")
    value = F.col("value")
    next_row = F.col("after")
    interpolated = value + (next_row.value - value) * (F.col("missing") - year) / (
        next_row.year - year
    )
    return (
        observations.filter(F.col("source").isin(*YEARLY_SOURCES) & is_finite("value"))
        .groupBy(*SERIES_KEYS, utc.year("timestamp").alias("year"))
        .agg(F.max_by("value", F.struct("timestamp", "id")).alias("value"))
        .withColumn("after", lead_expr)
        .filter(next_row.year > year + 1)
        .withColumn("missing", F.explode(F.sequence(year + 1, next_row.year - 1)))
        .select(
            utc.start_of_year("missing").alias("timestamp"),
            *SERIES_KEYS,
            interpolated.alias("value"),
            F.lit("estimated").alias("quality_flag"),
        )
    )


def generation_drops(
    observations: DataFrame,
    drop_ratio: float = 0.5,
    max_gap_hours: int = 24,
    recovery_ratio: float = 0.9,
) -> DataFrame:
    """Find generation drops below ``drop_ratio`` of the previous value, with recovery times."""
    series_keys = ["country_code", "source"]
    readings = (
        filter_finite_metrics(observations, GENERATION)
        .groupBy(*series_keys, "timestamp")
        .agg(F.min_by("value", "id").alias("value"))
    )
    sorted_readings = sort_into_slices(readings, *series_keys, "timestamp")
    value = F.col("value")
    previous_row = F.col("before")
    is_drop = (
        (utc.hours_between(previous_row.timestamp, "timestamp") <= max_gap_hours)
        & (previous_row.value > 0)
        & (value < drop_ratio * previous_row.value)
    )
    with_targets = (
        with_previous(
            sorted_readings, series_keys, "before", F.struct("timestamp", "value")
        )
        .withColumn("previous_mw", previous_row.value)
        .withColumn("target", F.when(is_drop, recovery_ratio * previous_row.value))
        .drop("before")
    )
    previous_mw = F.col("previous_mw")
    return find_first_crossings(sorted_readings, with_targets, series_keys).select(
        *series_keys,
        "timestamp",
        value.alias("value_mw"),
        previous_mw,
        (100 * (previous_mw - value) / previous_mw).alias("drop_pct"),
        F.col("reached_at").alias("recovered_at"),
    )
