"""Catalog of the built-in feeds, their input locations and their load filters."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators.joins import join_lookup
from gridlens.sources import downloads, eia, estimates, owid, rte, worldbank
from gridlens.sources.feed import ACCEPTED, SKIPPED, Feed
from gridlens.sources.tables import TABLE_SCHEMAS, read_table
from gridlens.storage.files import StoragePath

INPUT_TABLES = {
    owid.SOURCE: "owid_files",
    worldbank.SOURCE: "worldbank_payloads",
    estimates.SOURCE: "area_profiles",
    rte.SOURCE: "rte_payloads",
    eia.SOURCE: "eia_payloads",
}
# File extension of each downloaded feed.
FILE_TYPES = {
    owid.SOURCE: "csv",
    worldbank.SOURCE: "json",
    rte.SOURCE: "json",
    eia.SOURCE: "json",
}


@dataclass(frozen=True)
class LoadScope:
    """Filters and overrides applied to the feeds during a load. All ranges are inclusive."""

    # Country names to load from the country-year files; defaults to the tracked countries. Like the
    # codes below, accepts a list or a DataFrame of any size, here with a ``country_name`` column.
    countries: Sequence[str] | DataFrame | None = None
    # Country codes and year range for the yearly indicators; defaults to all countries.
    country_codes: Sequence[str] | DataFrame | None = None
    years: tuple[int, int] = worldbank.YEARS
    # Time range for half-hourly demand; defaults to the 30 days up to each download.
    start: str | None = None
    end: str | None = None
    estimate_years: tuple[int, int] = estimates.YEARS
    # Region override: one value for all rows, or a lookup table of ``country_code`` and ``region``.
    # Rows without an override keep the region from their feed.
    region: str | DataFrame | None = None

    def feed(
        self,
        spark: SparkSession,
        source: str,
        data_dir: str,
        downloads_dir: str | None = None,
    ) -> Feed:
        """Create the built-in feed for ``source``, resolving its input as ``read_input`` does."""
        folder = _landing_folder(spark, source, downloads_dir)
        downloads_df = None
        if source == owid.SOURCE and folder:
            input_df = owid.read_lines(spark, folder)
        else:
            input_df = read_input(spark, source, data_dir, downloads_dir)
        if source in FILE_TYPES:
            downloads_df = (
                downloads.list_landing_files(spark, folder) if folder else input_df
            )
        if source == owid.SOURCE and not folder:
            input_df = owid.parse_lines(input_df, required=owid.REQUIRED_COLUMNS)
        build_items = {
            owid.SOURCE: self._country_years,
            worldbank.SOURCE: self._indicators,
            estimates.SOURCE: partial(estimates.feed, years=self.estimate_years),
            rte.SOURCE: partial(rte.feed, start=self.start, end=self.end),
            eia.SOURCE: eia.feed,
        }[source]
        return Feed(
            source,
            input_df,
            lambda df: self._with_regions(build_items(df)),
            downloads=downloads_df,
        )

    def _country_years(self, lines: DataFrame) -> DataFrame:
        if not isinstance(self.countries, DataFrame):
            return owid.build_feed_from_lines(lines, owid.is_tracked(self.countries))
        items = owid.build_feed_from_lines(lines, wanted=F.lit(True))
        return _mark_unlisted_as_skipped(items, self.countries, "country_name")

    def _indicators(self, payloads: DataFrame) -> DataFrame:
        if not isinstance(self.country_codes, DataFrame):
            return worldbank.feed(payloads, self.country_codes, self.years)
        items = worldbank.feed(payloads, years=self.years)
        return _mark_unlisted_as_skipped(items, self.country_codes, "country_code")

    def _with_regions(self, items: DataFrame) -> DataFrame:
        if self.region is None:
            return items
        if isinstance(self.region, str):
            return items.withColumn("region", F.lit(self.region))
        region_overrides = self.region.select(
            "country_code", F.col("region").alias("chosen")
        )
        joined = join_lookup(items, region_overrides, ["country_code"])
        return joined.withColumn("region", F.coalesce("chosen", "region")).drop(
            "chosen"
        )


def land_downloads(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write the payloads in ``data_dir``'s download tables as files, one subfolder per feed."""
    for source, extension in FILE_TYPES.items():
        payloads = read_table(spark, data_dir, INPUT_TABLES[source])
        downloads.write_landing_files(payloads, f"{folder}/{source}", extension)


def read_input(
    spark: SparkSession, source: str, data_dir: str, downloads_dir: str | None = None
) -> DataFrame:
    """Read a feed's input table, or its raw files in ``downloads_dir/<source>`` if that is given.

    The download folder must exist, but a feed with no subfolder yields an empty DataFrame.
    """
    table = INPUT_TABLES[source]
    if downloads_dir is None or source not in FILE_TYPES:
        return read_table(spark, data_dir, table)
    empty_df = spark.read.schema(TABLE_SCHEMAS[table]).parquet()
    if not (folder := _landing_folder(spark, source, downloads_dir)):
        return empty_df
    request_columns = empty_df.drop("payload_id", "fetched_at", "body").columns
    return downloads.read_landing_files(spark, folder, request_columns)


def _landing_folder(
    spark: SparkSession, source: str, downloads_dir: str | None
) -> str | None:
    if downloads_dir is None:
        return None
    if not StoragePath(spark, downloads_dir).exists():
        raise FileNotFoundError(f"There is no download folder {downloads_dir}.")
    folder = f"{downloads_dir}/{source}"
    return folder if StoragePath(spark, folder).exists() else None


def _mark_unlisted_as_skipped(
    items: DataFrame, allowlist: DataFrame, join_key: str
) -> DataFrame:
    allowed_keys = (
        allowlist.select(join_key)
        .dropna()
        .distinct()
        .withColumn("is_listed", F.lit(True))
    )
    is_unlisted = (F.col("status") == ACCEPTED) & F.col("is_listed").isNull()
    status = F.when(is_unlisted, SKIPPED).otherwise(F.col("status"))
    return (
        join_lookup(items, allowed_keys, [join_key])
        .withColumn("status", status)
        .drop("is_listed")
    )
