"""Daily generation forecasts for each grid.

Values are normalised by each grid's rolling median, so a single linear regression covers all grids,
including unseen ones. It learns the rate of reversion to that median and the effect of a season
change separately for each horizon.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.functions.numbers import finite_or_null, is_finite
from gridlens.storage.scratch import materialize

LEVEL_DAYS = 28
# Larger relative deviations from the median are treated as sensor faults and clipped to this value.
MAX_DEVIATION = 0.5


def forecast_generation(
    telemetry: DataFrame,
    first_origin: date = date(2024, 1, 1),
    horizons: Sequence[int] = (1, 7),
) -> DataFrame:
    """Forecast every horizon from each day since ``first_origin``, training on earlier days."""
    examples_df = materialize(_build_examples(telemetry, horizons))
    scale = F.greatest(F.abs("level"), F.lit(1.0))

    def clipped_deviation(col_name: str) -> Column:
        deviation = (F.col(col_name) - F.col("level")) / scale
        return F.greatest(
            F.least(deviation, F.lit(MAX_DEVIATION)), F.lit(-MAX_DEVIATION)
        )

    def wet_season_flag(day: Column) -> Column:
        return utc.is_wet_month(F.month(day)).cast("double")

    target_day = F.date_add("origin_day", F.col("horizon_days"))
    season_change = wet_season_flag(target_day) - wet_season_flag(F.col("origin_day"))
    base_features = (F.lit(1.0), clipped_deviation("origin_mw"), season_change)
    features = [
        F.when(F.col("horizon_days") == horizon, feature).otherwise(0.0)
        for horizon in horizons
        for feature in base_features
    ]
    train_df = examples_df.filter(
        (target_day < first_origin) & F.col("actual_mw").isNotNull()
    )
    weights = _fit_least_squares(
        train_df,
        features,
        clipped_deviation("actual_mw") - clipped_deviation("origin_mw"),
    )
    predicted_change = sum(
        weight * feature for weight, feature in zip(weights, features)
    )
    forecast = F.col("level") + scale * (
        clipped_deviation("origin_mw") + predicted_change
    )
    return examples_df.filter(F.col("origin_day") >= first_origin).select(
        "grid_id",
        "origin_day",
        "horizon_days",
        "origin_mw",
        F.coalesce(finite_or_null(forecast), "origin_mw").alias("forecast_mw"),
        "actual_mw",
    )


def _build_examples(telemetry: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Return the daily mean, its rolling median and the target mean per grid, day and horizon."""
    window = Window.partitionBy("grid_id").orderBy(F.unix_date("origin_day"))
    recent_values = F.sort_array(
        F.collect_list("origin_mw").over(window.rangeBetween(1 - LEVEL_DAYS, 0))
    )
    rolling_median = F.get("recent", (F.size("recent") / 2).cast("int")).alias("level")
    targets = (
        F.struct(
            F.lit(horizon).alias("horizon_days"),
            F.max("origin_mw")
            .over(window.rangeBetween(horizon, horizon))
            .alias("actual_mw"),
        )
        for horizon in horizons
    )
    return (
        telemetry.filter(is_finite("generation_mw"))
        .groupBy("grid_id", utc.day("read_at").alias("origin_day"))
        .agg(F.avg("generation_mw").alias("origin_mw"))
        .withColumns({"recent": recent_values, "outcomes": F.array(*targets)})
        .select(
            "grid_id", "origin_day", "origin_mw", rolling_median, F.inline("outcomes")
        )
    )


def _fit_least_squares(
    df: DataFrame, features: Sequence[Column], target: Column
) -> list[float]:
    """Fit least-squares weights in one pass. Empty input gives zeros, which predict no change."""
    if df.isEmpty():
        return [0.0] * len(features)
    train_df = df.select(array_to_vector(F.array(*features)), target).toDF(
        "features", "label"
    )
    regression = LinearRegression(solver="normal", fitIntercept=False, regParam=1e-6)
    return regression.fit(train_df).coefficients.toArray().tolist()
