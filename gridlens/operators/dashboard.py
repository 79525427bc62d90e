"""Datasets for the dashboard's charts, leaderboards and low-access warning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.latest import latest
from gridlens.functions.tiers import ACCESS_TIERS, TRANSITION_TIERS, tier
from gridlens.operators.indicators import (
    access_gap,
    access_vs_consumption,
    get_latest_metric,
)
from gridlens.operators.joins import union_by_name
from gridlens.operators.ordering import (
    desc_sort_keys,
    asc_sort_keys,
    top,
    with_position,
)
from gridlens.operators.power import NIGERIA
from gridlens.operators.selection import filter_by_metrics
from gridlens.schema import ACCESS, GENERATION, RENEWABLES


def _explode_with_position(top_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Explode the array returned by ``top`` into rows with a 1-based ``position``."""
    exploded = top_df.select("top", F.posexplode("top"))
    return exploded.select((F.col("pos") + 1).alias("position"), "col.*", *extra_cols)


def energy_mix_top(observations: DataFrame, count: int = 15) -> DataFrame:
    """Return the top countries by renewable share, treating the rest of the mix as fossil."""
    shares = get_latest_metric(observations, RENEWABLES).filter(
        F.col("value").isNotNull()
    )
    top_countries = top(shares, desc_sort_keys("value", "country_code"), count)
    return _explode_with_position(top_countries).withColumn(
        "fossil_pct", 100 - F.col("value")
    )


def worst_access(observations: DataFrame, count: int = 3) -> DataFrame:
    """Return the countries with the lowest electricity access, without applying a threshold.

    ``warning_names`` holds their names as a comma-separated string.
    """
    access = get_latest_metric(observations, ACCESS)
    bottom_countries = top(access, asc_sort_keys("value", "country_code"), count)
    return _explode_with_position(
        bottom_countries, F.array_join("top.country_name", ", ").alias("warning_names")
    )


def league_table(observations: DataFrame) -> DataFrame:
    """Rank and tier all countries on the access (ascending) and transition (descending) boards."""
    is_access = F.col("metric") == ACCESS
    value = F.col("value")
    latest_values = (
        filter_by_metrics(observations, ACCESS, RENEWABLES)
        .groupBy("metric", "country_code")
        .agg(latest("country_name"), latest("value"))
        .withColumn("standing", F.when(is_access, value).otherwise(-value))
    )
    access_tier = tier(value, ACCESS_TIERS)
    transition_tier = tier(value, TRANSITION_TIERS)
    return with_position(
        latest_values, ["metric"], asc_sort_keys("standing", "country_code")
    ).select(
        F.when(is_access, "access").otherwise("transition").alias("board"),
        "position",
        "country_code",
        "country_name",
        value,
        F.when(is_access, access_tier).otherwise(transition_tier).alias("tier"),
    )


def build_chart_points(
    observations: DataFrame, timeline_country: str = NIGERIA
) -> DataFrame:
    """Return the data points for all four charts, numbered in plot order within each chart."""

    def to_bar_points(
        df: DataFrame, chart: str, value_col: str, other_col: str, sort_sign: int
    ) -> DataFrame:
        return df.select(
            F.lit(chart).alias("chart"),
            "country_code",
            F.col(value_col).alias("value"),
            F.col(other_col).alias("other_value"),
            (sort_sign * F.col(value_col)).alias("standing"),
        )

    timeline = (
        filter_by_metrics(observations, GENERATION)
        .filter(F.col("country_code") == timeline_country)
        .select(
            F.lit("generation").alias("chart"),
            "country_code",
            "value",
            "timestamp",
            "id",
        )
    )
    points = union_by_name(
        to_bar_points(access_gap(observations), "access", "value", "no_access_pct", 1),
        to_bar_points(energy_mix_top(observations), "mix", "value", "fossil_pct", -1),
        to_bar_points(
            access_vs_consumption(observations),
            "per_capita",
            "kwh_per_capita",
            "access_pct",
            -1,
        ),
        timeline,
    )
    sort_keys = [*asc_sort_keys("standing", "country_code"), "timestamp", "id"]
    return with_position(points, ["chart"], sort_keys).select(
        "chart", "position", "country_code", "timestamp", "value", "other_value"
    )
