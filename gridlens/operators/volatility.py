"""Grid volatility per country, measured as the dispersion of generation and demand values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import moments, utc
from gridlens.functions.numbers import finite_or_null, round_even
from gridlens.operators.clipping import clip_outliers
from gridlens.operators.selection import filter_finite_metrics, filter_by_metrics
from gridlens.schema import DEMAND, GENERATION

# Minimum sample size for a meaningful measure of dispersion.
MIN_VALUES = 3


def demand_volatility(observations: DataFrame, list_all: bool = False) -> DataFrame:
    """Compute the mean, standard deviation, coefficient of variation and range per country.

    Generation and demand values are pooled. Countries with fewer than ``MIN_VALUES`` values are
    dropped, or returned with null statistics if ``list_all`` is set.
    """
    summary = moments.aggregate_moments(finite_or_null("value"))
    stats = {
        "mean_mw": round_even("mean_mw", 1),
        "std_mw": round_even("std_mw", 1),
        "cv_pct": round_even("cv_pct", 2),
        "max_swing_mw": round_even("max_swing_mw", 1),
        "n_observations": F.col("n_observations"),
    }
    has_min_values = F.col("n_observations") >= MIN_VALUES
    return (
        filter_by_metrics(observations, GENERATION, DEMAND)
        .groupBy(F.col("country_code").alias("country"))
        .agg(*moments.volatility_columns(summary))
        .filter(has_min_values | F.lit(list_all))
        .withColumns(
            {name: F.when(has_min_values, expr) for name, expr in stats.items()}
        )
        .select("country", *stats)
    )


def rolling_volatility(observations: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute each country's volatility over the trailing ``window_days`` for each day with data.

    Readings are pre-aggregated, so the window slides over one row per day regardless of volume.
    """
    trailing_window = (
        Window.partitionBy("country_code")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        filter_finite_metrics(observations, GENERATION, DEMAND)
        .groupBy("country_code", utc.day("timestamp").alias("day"))
        .agg(moments.aggregate_moments("value").alias("daily"))
        .withColumn("pooled", moments.merge_moments("daily", trailing_window))
        .filter(F.col("pooled.n") >= MIN_VALUES)
        .select("country_code", "day", *moments.volatility_columns("pooled"))
    )


def compute_robust_volatility(
    observations: DataFrame, n_sigma: float = 3.0
) -> DataFrame:
    """Compute each country's volatility after sigma clipping outliers such as meter glitches."""
    values = filter_finite_metrics(observations, GENERATION, DEMAND).select(
        "country_code", "value"
    )
    return (
        clip_outliers(values, "country_code", n_sigma)
        .filter(F.col("n_kept") + F.col("n_removed") >= MIN_VALUES)
        .withColumnsRenamed({"mean": "mean_mw", "std": "std_mw"})
        .withColumn("cv_pct", F.try_divide(100 * F.col("std_mw"), F.col("mean_mw")))
    )
