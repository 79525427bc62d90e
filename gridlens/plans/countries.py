"""Jobs that compute country indicators and dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import dashboard, indicators, power, regions
from gridlens.plans.inputs import read_observations
from gridlens.sources import owid
from gridlens.sources.tables import read_table
from gridlens.storage.scratch import resolve_output_dir
from gridlens.storage.table import publish


def access_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's latest electricity access rate, share without access and risk tier."""
    return indicators.access_gap(read_observations(spark, data_dir))


def transition_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's latest renewable share of electricity and its transition tier."""
    return indicators.transition_score(read_observations(spark, data_dir))


def per_capita_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by their latest per capita electricity consumption."""
    return indicators.per_capita_ranking(read_observations(spark, data_dir))


def access_vs_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each country to a quadrant by per capita consumption and access rate."""
    return indicators.access_vs_consumption(read_observations(spark, data_dir))


def access_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's access tier history as validity periods."""
    return indicators.access_tier_history(read_observations(spark, data_dir))


def population_without_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population without electricity access in each country."""
    country_years = owid.parse_lines(read_table(spark, data_dir, "owid_files"))
    return indicators.population_without_access(
        read_observations(spark, data_dir), country_years
    )


def region_energy_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's yearly share of electricity demand with its share of population."""
    records = owid.parse_lines(
        read_table(spark, data_dir, "owid_files"), required=owid.REQUIRED_COLUMNS
    )
    return regions.compute_energy_gap(
        owid.to_wide_table(records), read_table(spark, data_dir, "countries")
    )


def electricity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each country's yearly generation into fossil, hydro, solar, wind and other shares."""
    return indicators.electricity_mix(read_observations(spark, data_dir))


def energy_mix_top(spark: SparkSession, data_dir: str, *, count: int = 15) -> DataFrame:
    """Return the top ``count`` countries by renewable share, treating the remainder as fossil."""
    return dashboard.energy_mix_top(read_observations(spark, data_dir), count)


def worst_access(spark: SparkSession, data_dir: str, *, count: int = 3) -> DataFrame:
    """Return the countries with the lowest electricity access, for the dashboard warning."""
    return dashboard.worst_access(read_observations(spark, data_dir), count)


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full country rankings by access and by renewable share, with their tiers."""
    return dashboard.league_table(read_observations(spark, data_dir))


def dashboard_export(
    spark: SparkSession, data_dir: str, *, export_dir: str | None = None
) -> DataFrame:
    """Publish one dataset per dashboard chart, all at once and from the same store snapshot."""
    points = dashboard.build_chart_points(read_observations(spark, data_dir))
    return publish(
        points, resolve_output_dir(spark, export_dir, "dashboard"), split_by="chart"
    )


def country_year_panel(
    spark: SparkSession, data_dir: str, *, export_dir: str | None = None
) -> DataFrame:
    """Publish metrics of every grain as one wide country-year table for export and modelling."""
    panel = power.country_year_panel(read_observations(spark, data_dir))
    return publish(panel, resolve_output_dir(spark, export_dir, "country-year-panel"))
