"""A utility's grid telemetry as a feed of observations.

It uses only the ``Feed`` API, as a custom feed would, and is opt-in: no load includes it
by default.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.numbers import finite_or_null
from gridlens.operators.joins import join_lookup
from gridlens.schema import DEMAND, GENERATION
from gridlens.sources.feed import Feed
from gridlens.sources.tables import read_table

# Source telemetry column for each metric.
METRIC_COLUMNS = {GENERATION: "generation_mw", DEMAND: "load_mw"}


def telemetry_feed(spark: SparkSession, data_dir: str) -> Feed:
    """Build a feed of each reading's generation and load, attributed to its grid's country."""
    readings, grids, countries = (
        read_table(spark, data_dir, name)
        for name in ("grid_telemetry", "grids", "countries")
    )
    return Feed(
        "telemetry",
        readings,
        lambda df: to_observations(df, grids, countries),
        "row_id",
    )


def to_observations(
    readings: DataFrame, grids: DataFrame, countries: DataFrame
) -> DataFrame:
    """Unpivot each reading into two rows, with its grid as the source.

    ``country_code`` is null for grids without a country.
    """
    readings_with_country = join_lookup(
        readings, grids.select("grid_id", "country_code"), ["grid_id"]
    )
    metric_structs = (
        F.struct(F.lit(metric).alias("metric"), finite_or_null(column).alias("value"))
        for metric, column in METRIC_COLUMNS.items()
    )
    return join_lookup(readings_with_country, countries, ["country_code"]).select(
        "row_id",
        F.col("read_at").alias("timestamp"),
        "country_code",
        "country_name",
        "region",
        F.inline(F.array(*metric_structs)),
        F.lit("MW").alias("unit"),
        F.concat(F.lit("grid_"), F.col("grid_id").cast("string")).alias("source"),
    )
