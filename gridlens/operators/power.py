"""Daily, seasonal and yearly demand and generation aggregates, and capacity utilization."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.functions.numbers import divide_if_positive
from gridlens.operators.joins import join_lookup
from gridlens.operators.oil import get_brent_prices
from gridlens.operators.ordering import with_position
from gridlens.operators.selection import filter_finite_metrics, filter_by_metrics
from gridlens.schema import (
    ACCESS,
    DEMAND,
    GENERATION,
    OIL_PRODUCTION,
    PER_CAPITA,
    RENEWABLES,
)

# Default capacities in MW for Nigeria, used when they are missing from its profile.
NIGERIA = "NGA"
NIGERIA_CAPACITY = {"installed_mw": 13000.0, "available_mw": 4500.0}

PANEL_METRICS = (ACCESS, RENEWABLES, PER_CAPITA, GENERATION, DEMAND, OIL_PRODUCTION)
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _mean_of(metric: str) -> Column:
    return F.avg(F.when(F.col("metric") == metric, F.col("value")))


def with_capacity(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add installed and available capacity, joined on ``country_code``."""
    capacities = profiles.select("country_code", *NIGERIA_CAPACITY)
    is_nigeria = F.col("country_code") == NIGERIA
    return join_lookup(df, capacities, ["country_code"]).withColumns(
        {
            name: F.coalesce(name, F.when(is_nigeria, mw))
            for name, mw in NIGERIA_CAPACITY.items()
        }
    )


def generation_timeline(observations: DataFrame, profiles: DataFrame) -> DataFrame:
    """Number each country's generation rows chronologically and add the season and capacity."""
    generation = filter_by_metrics(observations, GENERATION).select(
        "id", "country_code", "timestamp", "value"
    )
    numbered = with_position(generation, ["country_code"], ["timestamp", "id"]).select(
        "id",
        "country_code",
        "position",
        "timestamp",
        "value",
        utc.is_wet_season("timestamp").alias("is_wet_season"),
    )
    return with_capacity(numbered, profiles)


def wet_season_bands(observations: DataFrame) -> DataFrame:
    """Return the wet season's start and end dates per country and year with generation data."""

    def first_day(month: int) -> Column:
        return F.make_date("year", F.lit(month), F.lit(1))

    return (
        filter_by_metrics(observations, GENERATION)
        .select("country_code", utc.year("timestamp").alias("year"))
        .distinct()
        .withColumn("wet_start", first_day(utc.FIRST_WET_MONTH))
        .withColumn("wet_end", F.last_day(first_day(utc.LAST_WET_MONTH)))
    )


def daily_load_summary(observations: DataFrame) -> DataFrame:
    """Compute daily mean, min and peak demand, peak time and load factor per country and source."""
    # Negate the value so that min() selects the peak and breaks ties by earliest timestamp.
    peak = F.min(F.struct((-F.col("value")).alias("negated"), "timestamp"))
    return (
        filter_finite_metrics(observations, DEMAND)
        .groupBy("country_code", "source", utc.day("timestamp").alias("day"))
        .agg(
            F.count("*").alias("n_readings"),
            F.avg("value").alias("mean_mw"),
            F.min("value").alias("min_mw"),
            F.max("value").alias("peak_mw"),
            peak.timestamp.alias("peak_at"),
        )
        .withColumn("load_factor", divide_if_positive("mean_mw", "peak_mw"))
    )


def load_quantiles(observations: DataFrame) -> DataFrame:
    """Compute approximate quantiles of demand and generation for each country."""
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_finite_metrics(observations, DEMAND, GENERATION)
        .groupBy("country_code", "metric")
        .agg(
            F.count("*").alias("n_values"),
            F.min("value").alias("min_mw"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("value").alias("max_mw"),
        )
    )


def seasonal_capacity_use(observations: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute mean generation as a share of demand and capacity per country, year and season."""
    season = F.when(utc.is_wet_season("timestamp"), "wet").otherwise("dry")
    seasonal_means = (
        filter_finite_metrics(observations, GENERATION, DEMAND)
        .groupBy(
            "country_code", utc.year("timestamp").alias("year"), season.alias("season")
        )
        .agg(
            F.count_if(F.col("metric") == GENERATION).alias("n_readings"),
            _mean_of(GENERATION).alias("mean_generation_mw"),
            _mean_of(DEMAND).alias("mean_demand_mw"),
        )
        .filter(F.col("n_readings") > 0)
    )
    generation_pct = 100 * F.col("mean_generation_mw")
    return with_capacity(seasonal_means, profiles).select(
        *seasonal_means.columns,
        divide_if_positive(generation_pct, "mean_demand_mw").alias("demand_cover_pct"),
        divide_if_positive(generation_pct, "installed_mw").alias("installed_use_pct"),
        divide_if_positive(generation_pct, "available_mw").alias("available_use_pct"),
    )


def country_year_panel(observations: DataFrame) -> DataFrame:
    """Pivot metric means to one row per country and year, and add the year's mean Brent price."""
    year = utc.year("timestamp").alias("year")
    means = [_mean_of(metric).alias(metric) for metric in PANEL_METRICS]
    panel = (
        filter_finite_metrics(observations, *PANEL_METRICS)
        .groupBy("country_code", year)
        .agg(*means, F.count("*").alias("n_values"))
    )
    prices = (
        get_brent_prices(observations)
        .groupBy(year)
        .agg(F.avg("value").alias("brent_price"))
    )
    return join_lookup(panel, prices, ["year"])
