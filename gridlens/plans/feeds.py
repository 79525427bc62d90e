"""Jobs that read, normalise and audit downloads without accessing the store."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridlens.operators.joins import union_by_name
from gridlens.sources import audit, downloads, eia, feed, owid, rte, worldbank
from gridlens.sources.tables import read_table
from gridlens.storage.scratch import (
    materialize,
    resolve_output_dir,
    new_scratch_path,
    scratch_scope,
)
from gridlens.storage.table import publish

log = logging.getLogger(__name__)


def owid_csv_scan(
    spark: SparkSession, data_dir: str, *, csv_dir: str | None = None
) -> DataFrame:
    """Read a directory of country-year CSV files with differing headers into one typed table.

    Each file is scanned once, and large files are split across tasks. If ``csv_dir`` is omitted,
    the downloads in ``data_dir`` are first written as files to a new landing directory.
    """
    with scratch_scope():
        if csv_dir is None:
            csv_dir = new_scratch_path(spark, "landed-csv", parts=downloads.SHARDS)
            files = read_table(spark, data_dir, "owid_files")
            downloads.write_landing_files(files.drop("fetched_at"), csv_dir, "csv")
        skip_metrics = Observation()
        lines = owid.read_lines(spark, csv_dir).observe(
            skip_metrics,
            F.count_if(F.col("position").isNotNull() & ~F.col("intact")).alias("lines"),
            F.count_if(~F.col("readable")).alias("files"),
        )
        wide_df = materialize(owid.to_wide_table(lines), outlive_scope=True)
    log.info("Skipped as broken: %s", skip_metrics.get)
    return wide_df


def owid_select(
    spark: SparkSession, data_dir: str, *, countries: Sequence[str] | None = None
) -> DataFrame:
    """Return wide country-year rows for ``countries`` (default: the 14 tracked countries)."""
    lines = owid.parse_lines(read_table(spark, data_dir, "owid_files"))
    return owid.to_wide_table(lines).filter(owid.is_tracked(countries or None))


def owid_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot country-year rows for all countries into one observation per non-null metric."""
    return feed.observations(
        owid.build_full_feed(read_table(spark, data_dir, "owid_files"))
    )


def worldbank_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten indicator responses into rows of country, year and value."""
    return worldbank.flatten(read_table(spark, data_dir, "worldbank_payloads"))


def worldbank_normalize(
    spark: SparkSession, data_dir: str, *, country_codes: Sequence[str] | None = None
) -> DataFrame:
    """Return access, renewables and per-capita observations, without deduplication."""
    payloads = read_table(spark, data_dir, "worldbank_payloads")
    return feed.observations(worldbank.feed(payloads, country_codes or None))


def rte_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested demand responses into one row per half-hourly reading, in UTC."""
    return rte.flatten(read_table(spark, data_dir, "rte_payloads"))


def rte_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 30 days of each demand response as observations, without deduplication."""
    return feed.observations(rte.feed(read_table(spark, data_dir, "rte_payloads")))


def eia_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten price and production responses into typed rows with facets and period start."""
    return eia.flatten(read_table(spark, data_dir, "eia_payloads"))


def eia_crude_prices(
    spark: SparkSession, data_dir: str, *, frequency: str | None = None
) -> DataFrame:
    """Return Brent and WTI price observations, optionally filtered by ``frequency``."""
    payloads = read_table(spark, data_dir, "eia_payloads")
    if frequency is not None:
        payloads = payloads.filter(F.col("frequency") == frequency)
    return feed.observations(eia.feed(payloads, eia.CRUDE))


def eia_gas_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Henry Hub gas price observations, without deduplication."""
    return feed.observations(
        eia.feed(read_table(spark, data_dir, "eia_payloads"), eia.GAS)
    )


def eia_oil_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crude oil production observations for African producers, without deduplication."""
    return feed.observations(
        eia.feed(read_table(spark, data_dir, "eia_payloads"), eia.PRODUCTION)
    )


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three yearly indicators and three price and production datasets in long format."""
    indicators = worldbank.feed(read_table(spark, data_dir, "worldbank_payloads"))
    commodities = eia.feed(read_table(spark, data_dir, "eia_payloads"))
    return feed.observations(indicators.unionByName(commodities))


def code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the mapping for each downloaded indicator and producer code to find unmapped codes."""
    return audit.count_code_usage(
        read_table(spark, data_dir, "worldbank_payloads"),
        read_table(spark, data_dir, "eia_payloads"),
    )


def payload_audit(
    spark: SparkSession, data_dir: str, *, audit_dir: str | None = None
) -> DataFrame:
    """Validate each JSON response, count its invalid items and quarantine failed downloads.

    Missing and malformed payloads are written with their body to the ``outcome=quarantine``
    partition.
    """
    audits = [
        audit.audit_payloads(
            source.parse(read_table(spark, data_dir, f"{source.SOURCE}_payloads")),
            source.SOURCE,
            source.item_time,
        )
        for source in (worldbank, rte, eia)
    ]
    outcome = F.when(
        F.col("status").isin(*audit.FAILED_STATUSES), "quarantine"
    ).otherwise("accepted")
    audit_df = union_by_name(*audits).withColumn("outcome", outcome)
    published_df = publish(
        audit_df,
        resolve_output_dir(spark, audit_dir, "payload-audit"),
        split_by="outcome",
    )
    return published_df.drop("outcome", "failed_body")
