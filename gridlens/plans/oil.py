"""Jobs that relate the Brent price to oil production and grid telemetry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import oil
from gridlens.operators.offers import dedup_keep_first
from gridlens.plans.inputs import read_observations, read_telemetry
from gridlens.schema import ARRIVAL_COLUMNS, KEY
from gridlens.sources import eia, feed
from gridlens.sources.tables import read_table


def series_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each country's oil production to the Brent price on timestamp."""
    return oil.align_output_with_price(read_observations(spark, data_dir))


def price_production_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate oil production with the Brent price for every producer in the store."""
    observations_df = read_observations(spark, data_dir)
    return oil.price_production_correlation(
        prices=observations_df, output=observations_df
    )


def eia_correlation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each known producer's output with the Brent price, using raw EIA payloads."""
    payloads_df = read_table(spark, data_dir, "eia_payloads")

    def parse_and_deduplicate(dataset: str) -> DataFrame:
        records_df = feed.get_accepted_items(eia.feed(payloads_df, dataset)).select(
            *KEY, *ARRIVAL_COLUMNS, "value"
        )
        return dedup_keep_first(
            records_df.filter(F.col("country_code") != eia.UNKNOWN_CODE)
        )

    return oil.price_production_correlation(
        parse_and_deduplicate(eia.CRUDE), parse_and_deduplicate(eia.PRODUCTION)
    )


def oil_price_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join readings to the last known Brent price and backfill missing oil prices from it."""
    telemetry_df = read_telemetry(spark, data_dir)
    return oil.backfill_oil_price(telemetry_df, read_observations(spark, data_dir))


def oil_price_grid_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each country's monthly outage rate with the Brent price, lagged 0 to 12 months."""
    return oil.correlate_price_with_outages(
        read_telemetry(spark, data_dir),
        read_table(spark, data_dir, "grids"),
        read_observations(spark, data_dir),
    )
