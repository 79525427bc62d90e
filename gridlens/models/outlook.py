"""Next-day outage forecasts based on each grid's history to date.

Readings are aggregated by day first, so the windows over a grid's history hold one row per day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.functions.numbers import finite_or_null, round_even
from gridlens.functions.risk import LABEL, is_labelled
from gridlens.models.metrics import evaluate
from gridlens.models.outage import BoostingConfig, OutageModel
from gridlens.operators.telemetry import MEASUREMENTS, with_features

# The next day is much harder to predict than the next few hours, so a few shallow trees work best.
SETTINGS = BoostingConfig(rounds=30, max_depth=3, rate=0.15)
DAILY_MEANS = (*MEASUREMENTS, "generation_gap")
TRAILING_MEANS = (
    "generation_mw",
    "generation_gap",
    "voltage_variance",
    "temperature",
    "n_readings",
)
TRAILING_DAYS = (7, 30)
# Smooth outage rates with a prior of this many days at the base rate, to stabilize short histories.
PRIOR_DAYS, USUAL_RATE = 8, 0.25
FEATURES = (
    *DAILY_MEANS,
    "n_readings",
    *(f"{name}_{days}d" for days in TRAILING_DAYS for name in TRAILING_MEANS),
    "outage_rate_30d",
    "outage_rate",
    "next_is_wet_season",
)


def build_daily_features(telemetry: DataFrame) -> DataFrame:
    """Return end-of-day ``FEATURES`` for each grid and ``origin_day`` that has a reading.

    ``actual_outage`` indicates whether any reading on the next day was followed by an outage.
    Outage rates exclude the current day because its labels are not yet known.
    """
    grid_window = Window.partitionBy("grid_id").orderBy(F.unix_date("origin_day"))

    def smoothed_outage_rate(start_offset: int) -> Column:
        window = grid_window.rangeBetween(start_offset, -1)
        outages = F.coalesce(F.sum("outcome").over(window), F.lit(0))
        return (outages + PRIOR_DAYS * USUAL_RATE) / (
            F.count("outcome").over(window) + PRIOR_DAYS
        )

    rolling_means = {
        f"{name}_{days}d": F.avg(name).over(grid_window.rangeBetween(1 - days, 0))
        for days in TRAILING_DAYS
        for name in TRAILING_MEANS
    }
    next_day_month = F.month(F.date_add("origin_day", 1))
    return (
        with_features(telemetry)
        .groupBy("grid_id", utc.day("read_at").alias("origin_day"))
        .agg(
            # Round so that summation order cannot push a daily mean across a split threshold.
            *(
                round_even(F.avg(finite_or_null(name)), 6).alias(name)
                for name in DAILY_MEANS
            ),
            F.count("*").alias("n_readings"),
            F.max(F.when(is_labelled(), F.col(LABEL))).alias("outcome"),
        )
        .withColumns(
            {
                **rolling_means,
                "outage_rate_30d": smoothed_outage_rate(-30),
                "outage_rate": smoothed_outage_rate(Window.unboundedPreceding),
                "next_is_wet_season": utc.is_wet_month(next_day_month).cast("int"),
                "actual_outage": F.max("outcome").over(grid_window.rangeBetween(1, 1)),
            }
        )
        .select("grid_id", "origin_day", *FEATURES, "actual_outage")
    )


def fit(
    daily_df: DataFrame, first_origin: date, settings: BoostingConfig = SETTINGS
) -> OutageModel:
    """Fit a model on the rows whose label comes from readings before ``first_origin``."""
    is_label_known = (F.date_add("origin_day", 1) < first_origin) & F.col(
        "actual_outage"
    ).isNotNull()
    train_df = daily_df.filter(is_label_known).withColumns(
        {"row_id": F.xxhash64("grid_id", "origin_day"), LABEL: F.col("actual_outage")}
    )
    return OutageModel.fit(train_df, settings, FEATURES)


def predict_next_day_risk(model: OutageModel, daily_df: DataFrame) -> DataFrame:
    """Predict next-day outage risk for every row, imputing any missing features."""
    return model.score(daily_df, fill_missing=True).select(
        "grid_id",
        "origin_day",
        "probability",
        "risk_score",
        "risk_level",
        "actual_outage",
    )


def report(predictions: DataFrame) -> DataFrame:
    """Return one row of class counts, precision, recall and ROC AUC for labelled predictions."""
    return evaluate(
        predictions.withColumnRenamed("actual_outage", LABEL).filter(is_labelled())
    )
