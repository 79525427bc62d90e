"""Jobs that query, profile and audit the observation store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import indicators, inventory, quality, selection, series
from gridlens.operators.joins import estimate_size_bytes
from gridlens.operators.selection import ObservationRequest
from gridlens.plans.inputs import open_store, read_observations
from gridlens.schema import ACCESS, GENERATION, OIL_PRODUCTION, PER_CAPITA
from gridlens.session import small_sorts
from gridlens.storage.layout import ROWS_PER_FOLDER
from gridlens.storage.scratch import materialize, releasing_scratch

HEADLINE_METRICS = (GENERATION, ACCESS, PER_CAPITA)
STANDING_REQUESTS = {
    "country": ObservationRequest(["NGA"], HEADLINE_METRICS),
    "access": ObservationRequest(["NGA", "ZAF"], [ACCESS]),
    "period": ObservationRequest(start="2019-01-01", end="2020-01-01"),
}


def observation_query(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    country_codes: Sequence[str] | None = None,
    metrics: Sequence[str] | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Query observations by country, metric and inclusive time bounds, ordered by timestamp.

    The filters form a single request named ``custom``. With no filters, ``STANDING_REQUESTS`` is
    used. A partitioned store is pruned to the partitions for the requested metrics and periods.
    """
    custom_request = ObservationRequest(country_codes, metrics, start, end)
    requests = (
        STANDING_REQUESTS
        if custom_request == ObservationRequest()
        else {"custom": custom_request}
    )
    observations_df = read_observations(spark, data_dir, store_dir, requests.values())
    return selection.query_many(observations_df, requests)


def store_partition(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    rows_per_folder: int = ROWS_PER_FOLDER,
) -> DataFrame:
    """Rewrite the store partitioned by metric and period, and return partition statistics.

    Run this once on a store initialized from a large table, so that later loads and queries avoid
    a full scan of that table.
    """
    store = open_store(spark, data_dir, store_dir)
    store.compact(rows_per_folder)
    return store.folders()


def recent_observations(
    spark: SparkSession, data_dir: str, *, count: int = 20
) -> DataFrame:
    """Return each country's latest observations of generation, access and per-capita use."""
    headline_df = selection.filter_by_metrics(
        read_observations(spark, data_dir), *HEADLINE_METRICS
    )
    return selection.get_latest_rows(headline_df, count)


def series_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    metric: str = OIL_PRODUCTION,
    country_codes: Sequence[str] | None = None,
) -> DataFrame:
    """Extract a metric's finite values as a time series per country, in a column named after it."""
    observations_df = read_observations(spark, data_dir)
    return selection.extract_series(observations_df, metric, metric, country_codes)


def latest_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-missing value and attributes for each country and metric."""
    observations_df = read_observations(spark, data_dir)
    with small_sorts(spark, estimate_size_bytes(observations_df)):
        return materialize(indicators.latest_per_country(observations_df))


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's row count, time range and distinct country and source counts."""
    return inventory.store_summary(read_observations(spark, data_dir))


def rows_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored observations per country."""
    return inventory.rows_by_country(read_observations(spark, data_dir))


def distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the store's string columns, to reveal inconsistent spellings."""
    return inventory.distinct_profile(read_observations(spark, data_dir))


def approx_store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts of countries, series and timestamps, per metric and overall."""
    return inventory.approx_profile(read_observations(spark, data_dir))


def store_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored observations that fail a data quality check on codes, values, units or keys."""
    return quality.audit_store(read_observations(spark, data_dir))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the indicators shared by World Bank and OWID, including unmatched records."""
    return quality.reconcile_sources(read_observations(spark, data_dir))


@releasing_scratch
def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's freshness, ingestion lag and out-of-order row count."""
    return quality.feed_freshness(read_observations(spark, data_dir))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in half-hourly series and return them as time ranges to refetch."""
    return series.find_half_hourly_gaps(read_observations(spark, data_dir))


def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate the missing years within yearly series."""
    return series.fill_missing_years(read_observations(spark, data_dir))
