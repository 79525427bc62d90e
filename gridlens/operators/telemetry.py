"""Feature engineering, validation and low-generation streak detection for grid telemetry."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.functions.numbers import all_finite, finite_or_null, round_even
from gridlens.functions.risk import (
    LABEL,
    LOW_GENERATION_MW,
    is_labelled,
    is_outage,
    supply_gap,
)
from gridlens.operators.joins import join_lookup

# Input columns of the outage model, in feature vector order.
FEATURES = (
    "generation_mw",
    "load_mw",
    "generation_gap",
    "month",
    "day_of_week",
    "is_wet_season",
    "days_since_maintenance",
    "voltage_variance",
    "temperature",
    "oil_price",
    "consecutive_low_gen",
)
CALENDAR_FEATURES = ("month", "day_of_week", "is_wet_season")
# Decimal places for each measurement in the feature table.
FEATURE_DECIMALS = {
    "generation_mw": 1,
    "load_mw": 1,
    "generation_gap": 1,
    "voltage_variance": 3,
    "temperature": 1,
    "oil_price": 2,
}
NON_NEGATIVE_COLUMNS = (
    "generation_mw",
    "load_mw",
    "days_since_maintenance",
    "voltage_variance",
    "consecutive_low_gen",
)
MEASUREMENTS = (*NON_NEGATIVE_COLUMNS, "temperature", "oil_price")


def with_features(telemetry: DataFrame) -> DataFrame:
    """Add the derived feature columns, unrounded. ``day_of_week`` is 0 for Monday."""
    return telemetry.withColumns(
        {
            "generation_gap": supply_gap(),
            "month": utc.month("read_at"),
            "day_of_week": F.weekday(utc.day("read_at")),
            "is_wet_season": utc.is_wet_season("read_at").cast("int"),
        }
    )


def has_all_features() -> Column:
    """Return a predicate that checks all features are finite after ``with_features``.

    Any non-null timestamp has calendar features, so only ``read_at`` is checked for those.
    Filtering on them directly would recompute the date for each one.
    """
    measured_features = (name for name in FEATURES if name not in CALENDAR_FEATURES)
    return F.col("read_at").isNotNull() & all_finite(*measured_features)


def build_feature_table(telemetry: DataFrame) -> DataFrame:
    """Return each reading's date, hour, rounded features and label, without imputation."""
    rounded = {
        name: round_even(finite_or_null(name), scale)
        for name, scale in FEATURE_DECIMALS.items()
    }
    power_features = FEATURES[:3]
    other_features = FEATURES[3:]
    return (
        with_features(telemetry)
        .withColumns(
            {"date": utc.day("read_at"), "hour": utc.hour("read_at"), **rounded}
        )
        .select(
            "row_id", "grid_id", "date", *power_features, "hour", *other_features, LABEL
        )
    )


def with_country(df: DataFrame, grids: DataFrame) -> DataFrame:
    """Add ``country_code`` by joining on ``grid_id``, dropping rows without a country."""
    country_lookup = grids.select("grid_id", "country_code").filter(
        F.col("country_code").isNotNull()
    )
    return join_lookup(df, country_lookup, ["grid_id"], "inner")


def validate(telemetry: DataFrame, grids: DataFrame) -> DataFrame:
    """Validate readings for training, setting ``status`` to the first failed check or ``ok``."""
    reading_keys = ["grid_id", "read_at"]
    duplicate_keys = (
        telemetry.groupBy(*reading_keys)
        .agg(F.max("row_id").alias("final_row_id"), F.count("*").alias("versions"))
        .filter(F.col("versions") > 1)
        .drop("versions")
    )
    grid_lookup = grids.select("grid_id", F.lit(True).alias("is_registered"))
    status = (
        F.when(F.col("row_id") < F.col("final_row_id"), "superseded")
        .when(F.col("is_registered").isNull(), "unknown_grid")
        .when(~all_finite(*MEASUREMENTS), "incomplete")
        .when(F.least(*NON_NEGATIVE_COLUMNS) < 0, "negative")
        .when(~is_labelled(), "unlabelled")
        .otherwise("ok")
    )
    joined = join_lookup(
        join_lookup(telemetry, grid_lookup, ["grid_id"]), duplicate_keys, reading_keys
    )
    return joined.select(*telemetry.columns, status.alias("status"))


def low_generation_spells(
    telemetry: DataFrame, threshold_mw: float = LOW_GENERATION_MW
) -> DataFrame:
    """Find each grid's streaks of consecutive days with peak generation below ``threshold_mw``.

    Readings are aggregated by day first, so the window holds one row per grid and day.
    """
    # Gaps and islands: the date minus its row number is constant within a streak.
    row_number = F.row_number().over(Window.partitionBy("grid_id").orderBy("day"))
    return (
        telemetry.groupBy("grid_id", utc.day("read_at").alias("day"))
        .agg(
            F.min(finite_or_null("generation_mw")).alias("low"),
            F.max(finite_or_null("generation_mw")).alias("high"),
            F.bool_or(is_outage()).alias("had_outage"),
        )
        .filter(F.col("high") < threshold_mw)
        .withColumn("run", F.date_sub("day", row_number))
        .groupBy("grid_id", "run")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            F.count("*").cast("int").alias("n_days"),
            F.min("low").alias("min_generation_mw"),
            F.count_if("had_outage").cast("int").alias("outage_days"),
        )
        .drop("run")
    )
