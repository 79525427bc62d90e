"""Jobs that analyze the stored generation and demand observations."""

from pyspark.sql import DataFrame, SparkSession

from gridlens.models import load_shapes
from gridlens.operators import power, series, volatility
from gridlens.plans.inputs import read_observations
from gridlens.sources.tables import read_table
from gridlens.storage.scratch import releasing_scratch


def demand_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's grid volatility from the dispersion of its generation and demand."""
    return volatility.demand_volatility(read_observations(spark, data_dir))


def rolling_volatility(
    spark: SparkSession, data_dir: str, *, days: int = 30
) -> DataFrame:
    """Compute grid volatility per country and day over a trailing window."""
    return volatility.rolling_volatility(read_observations(spark, data_dir), days)


@releasing_scratch
def robust_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's grid volatility after iteratively removing three-sigma outliers."""
    return volatility.compute_robust_volatility(read_observations(spark, data_dir))


def generation_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's generation time series with its capacity and a wet-season flag."""
    profiles_df = read_table(spark, data_dir, "area_profiles")
    return power.generation_timeline(read_observations(spark, data_dir), profiles_df)


def wet_season_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wet-season date range for every year in each country's generation series."""
    return power.wet_season_bands(read_observations(spark, data_dir))


def seasonal_capacity_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare wet and dry season generation with demand and capacity, per country and year."""
    profiles_df = read_table(spark, data_dir, "area_profiles")
    return power.seasonal_capacity_use(read_observations(spark, data_dir), profiles_df)


@releasing_scratch
def generation_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find generation drops of more than 50% within 24 hours, and their recovery times."""
    return series.generation_drops(read_observations(spark, data_dir))


def daily_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean, minimum and peak demand, peak time and load factor."""
    return power.daily_load_summary(read_observations(spark, data_dir))


def approx_load_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the base, typical and peak quantiles of each country's demand and generation."""
    return power.load_quantiles(read_observations(spark, data_dir))


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster complete days of demand into four typical load shapes."""
    return load_shapes.cluster_shapes(
        load_shapes.daily_shapes(read_observations(spark, data_dir))
    )
