"""Regional shares of population and electricity demand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.joins import join_lookup

KWH_PER_TWH = 1e9


def compute_energy_gap(country_years: DataFrame, countries: DataFrame) -> DataFrame:
    """Aggregate population, demand, their shares and people without access per region and year.

    ``country_years`` is a wide country-year table. Only codes in ``countries`` are included, to
    avoid double counting zones and aggregates, and only for years with a positive population and
    non-negative demand. Each metric takes its value from the latest payload where it is not null.
    """

    def latest_non_null(name: str) -> Column:
        candidate = F.when(F.col(name).isNotNull(), F.struct("payload_id", name))
        return F.max(candidate)[name]

    def share_pct(name: str) -> Column:
        return 100 * F.try_divide(name, F.sum(name).over(Window.partitionBy("year")))

    region_lookup = countries.select(
        F.col("country_code").alias("iso_code"),
        F.coalesce("region", F.lit("unknown")).alias("region"),
    )
    without_access = (
        F.col("population") * F.greatest(100 - F.col("access"), F.lit(0.0)) / 100
    )
    return (
        join_lookup(
            country_years.filter(F.col("year").isNotNull()),
            region_lookup,
            ["iso_code"],
            "inner",
        )
        .groupBy("region", "iso_code", "year")
        .agg(
            latest_non_null("population").alias("population"),
            latest_non_null("electricity_demand").alias("demand"),
            latest_non_null("access_to_electricity").alias("access"),
        )
        .filter((F.col("population") > 0) & (F.col("demand") >= 0))
        .groupBy("region", "year")
        .agg(
            F.count("*").alias("n_countries"),
            F.sum("population").alias("population"),
            F.sum("demand").alias("demand_twh"),
            F.count("access").alias("n_with_access"),
            F.sum(F.when(F.col("access").isNotNull(), without_access)).alias(
                "people_without_access"
            ),
        )
        .select(
            "region",
            "year",
            "n_countries",
            "population",
            "demand_twh",
            (F.col("demand_twh") * KWH_PER_TWH / F.col("population")).alias(
                "kwh_per_capita"
            ),
            share_pct("population").alias("population_share_pct"),
            share_pct("demand_twh").alias("demand_share_pct"),
            "n_with_access",
            "people_without_access",
        )
    )
