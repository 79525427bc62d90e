"""Jobs that load feeds and incoming rows into the observation store, or preview a load.

Each feed is read from its table in ``data_dir`` or, if ``downloads_dir`` is given, from the raw
files in its ``owid``, ``worldbank``, ``rte`` or ``eia`` subdirectory.

Full loads also accept ``extra_feeds``. Each entry is a ``Feed`` or the import path of a factory
that takes ``(spark, data_dir)`` and returns one, e.g. ``my_package.feeds:meters``.
"""

import logging
import pkgutil
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import indicators, inventory, offers, revisions
from gridlens.operators.joins import estimate_size_bytes, union_by_name
from gridlens.plans.inputs import find_existing_store, open_store, read_observations
from gridlens.schema import KEY, OBSERVATION_COLUMNS
from gridlens.session import small_sorts
from gridlens.sources import catalog, eia, estimates, owid, rte, worldbank
from gridlens.sources.catalog import LoadScope
from gridlens.sources.downloads import SHARDS
from gridlens.sources.feed import Feed
from gridlens.sources.tables import TABLE_SCHEMAS, has_table, read_table, get_table_path
from gridlens.storage.loading import (
    build_feed_report,
    load_feeds,
    load_in_commits,
    iter_pending_loads,
)
from gridlens.storage.scratch import resolve_output_dir, new_scratch_path, scratch_scope
from gridlens.storage.store import Load, ObservationStore
from gridlens.storage.table import Table, publish

log = logging.getLogger(__name__)

FULL_LOAD = LoadScope(country_codes=worldbank.TRACKED_CODES)


def ingest_all(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    downloads_dir: str | None = None,
    half_hourly: bool = True,
    extra_feeds: Sequence[Feed | str] = (),
) -> DataFrame:
    """Load every feed into the store and summarise the store per country.

    The half-hourly feed is skipped if it is disabled or has no input table.
    """
    store = _load_all(
        spark, data_dir, store_dir, downloads_dir, extra_feeds, half_hourly
    ).store
    return inventory.growth_by_country(store.read(), store.appended())


def ingest_and_report(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    downloads_dir: str | None = None,
    report_dir: str | None = None,
    half_hourly: bool = True,
    extra_feeds: Sequence[Feed | str] = (),
) -> DataFrame:
    """Load every feed, then publish each country's access gap, transition tier and volatility."""
    store = _load_all(
        spark, data_dir, store_dir, downloads_dir, extra_feeds, half_hourly
    ).store
    observations = store.read()
    output_dir = resolve_output_dir(spark, report_dir, "country-report")
    with small_sorts(spark, estimate_size_bytes(observations)):
        return publish(indicators.country_report(observations), output_dir)


def custom_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    downloads_dir: str | None = None,
    extra_feeds: Sequence[Feed | str] = (
        "gridlens.sources.grid_readings:telemetry_feed",
    ),
) -> DataFrame:
    """Run the full load with additional custom feeds and return the inserted rows of all feeds.

    The default extra feed is the grid telemetry in ``data_dir``. Each feed's counts and rejected
    rows are persisted with the load.
    """
    load = _load_all(spark, data_dir, store_dir, downloads_dir, extra_feeds)
    return load.inserted().select(F.col("lot").alias("feed"), *OBSERVATION_COLUMNS)


def feed_load_report(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    downloads_dir: str | None = None,
    extra_feeds: Sequence[Feed | str] = (),
) -> DataFrame:
    """Load every feed and return per-feed payload and item counts for that load.

    Each item is ``dropped`` (invalid), ``skipped`` (out of scope) or ``offered`` (submitted to the
    store, then counted as a duplicate or inserted). An empty feed gets a row of zeros. Only extra
    feeds can produce rows that fail store validation, so the ``rejected`` count is included only
    when ``extra_feeds`` is given.
    """
    with scratch_scope():
        feeds = _build_feeds(spark, data_dir, downloads_dir, extra_feeds)
        report = build_feed_report(
            load_feeds(open_store(spark, data_dir, store_dir), feeds)
        )
    payload_count_dfs = (
        feed.downloads.select(F.lit(feed.name).alias("feed"), F.lit(1).alias("bodies"))
        for feed in feeds
        if feed.downloads is not None
    )
    feed_names = [*catalog.INPUT_TABLES, *(feed.name for feed in feeds)]
    all_feeds_df = spark.range(1).select(F.explode(F.lit(feed_names)).alias("feed"))
    rejected_cols = ["rejected"] if extra_feeds else []
    outcome_cols = (
        "dropped",
        "skipped",
        "offered",
        *rejected_cols,
        "duplicates",
        "inserted",
    )
    count_exprs = {
        "bodies": F.col("bodies"),
        "unreadable_bodies": F.col("unreadable"),
        "items": F.col("dropped") + F.col("skipped") + F.col("offered"),
        **{name: F.col(name) for name in outcome_cols},
    }
    totals = (
        F.coalesce(F.sum(expr), F.lit(0)).alias(name)
        for name, expr in count_exprs.items()
    )
    return (
        union_by_name(all_feeds_df, report, *payload_count_dfs)
        .groupBy("feed")
        .agg(*totals)
    )


def download_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    downloads_dir: str | None = None,
    store_dir: str | None = None,
    countries: Sequence[str] | None = None,
    country_codes: Sequence[str] | None = None,
    years: tuple[int, int] = (1990, 2024),
    start: str = "2024-01-01",
    end: str | None = None,
    estimate_years: tuple[int, int] = (2018, 2024),
    region: str | None = None,
    extra_feeds: Sequence[Feed | str] = (),
) -> DataFrame:
    """Backfill the store from a directory of raw downloads and return the inserted rows.

    Country names, codes and regions default to those in the ``countries`` table. If
    ``downloads_dir`` is omitted, the download tables in ``data_dir`` are first written as files
    to a landing directory.
    """
    countries_df = read_table(spark, data_dir, "countries")
    scope = LoadScope(
        countries=countries or countries_df,
        country_codes=country_codes or countries_df,
        years=years,
        start=start,
        end=end,
        estimate_years=estimate_years,
        region=region or countries_df,
    )
    with scratch_scope():
        if downloads_dir is None:
            downloads_dir = new_scratch_path(spark, "downloads", parts=f"*/{SHARDS}")
            catalog.land_downloads(spark, data_dir, downloads_dir)
        load = _load_all(
            spark, data_dir, store_dir, downloads_dir, extra_feeds, scope=scope
        )
    return load.inserted().select(*OBSERVATION_COLUMNS)


def owid_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    downloads_dir: str | None = None,
    countries: Sequence[str] | None = None,
    region: str | None = None,
) -> DataFrame:
    """Load CSV data for ``countries`` (default: tracked countries) and return the inserted rows."""
    scope = LoadScope(countries=countries or None, region=region)
    return _load_feed(spark, owid.SOURCE, scope, data_dir, downloads_dir, store_dir)


def worldbank_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    downloads_dir: str | None = None,
    country_codes: Sequence[str] | None = None,
    years: tuple[int, int] = worldbank.YEARS,
    region: str | None = None,
) -> DataFrame:
    """Load yearly access, renewables and per-capita indicators and return the inserted rows."""
    scope = LoadScope(country_codes=country_codes or None, years=years, region=region)
    return _load_feed(
        spark, worldbank.SOURCE, scope, data_dir, downloads_dir, store_dir
    )


def rte_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    downloads_dir: str | None = None,
    start: str | None = None,
    end: str | None = None,
    region: str | None = None,
) -> DataFrame:
    """Load half-hourly demand (default: last 30 days per download) and return the inserted rows."""
    scope = LoadScope(start=start, end=end, region=region)
    return _load_feed(spark, rte.SOURCE, scope, data_dir, downloads_dir, store_dir)


def eia_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    downloads_dir: str | None = None,
) -> DataFrame:
    """Load crude prices, gas prices and oil production and return the inserted rows."""
    return _load_feed(
        spark, eia.SOURCE, LoadScope(), data_dir, downloads_dir, store_dir
    )


def seasonal_estimate(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    years: tuple[int, int] = estimates.YEARS,
) -> DataFrame:
    """Load monthly generation estimates for unmeasured areas and return the inserted rows."""
    scope = LoadScope(estimate_years=years)
    return _load_feed(spark, estimates.SOURCE, scope, data_dir, None, store_dir)


def conform_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform incoming rows to the observation schema and log missing counts per required field."""
    incoming = read_table(spark, data_dir, "incoming_rows")
    log.info("Not conforming: %s", offers.count_rejections(incoming).first().asDict())
    return offers.conform(incoming)


def dedup_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each incoming batch, returning the first row and occurrence count per key."""
    return offers.dedup_batches(read_table(spark, data_dir, "incoming_rows"))


def new_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    incoming_dir: str | None = None,
) -> DataFrame:
    """Preview a load by returning the incoming rows whose key is not yet in the store.

    Rows are read from ``incoming_dir`` if given, otherwise from ``data_dir``. A partitioned store
    is pruned to the partitions matching the incoming metrics and days.
    """
    incoming_path = incoming_dir or get_table_path(data_dir, "incoming_rows")
    incoming = spark.read.schema(TABLE_SCHEMAS["incoming_rows"]).parquet(incoming_path)
    if store := find_existing_store(spark, data_dir, store_dir):
        return offers.new_rows(incoming, store.read_near)
    existing = read_table(spark, data_dir, "observations")
    return offers.new_rows(incoming, partial(offers.stored_near, existing))


def append_dedup(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Append deduplicated incoming rows to the store and return per-batch counts by outcome."""
    candidates = offers.to_candidates(read_table(spark, data_dir, "incoming_rows"))
    batch_counts = (
        open_store(spark, data_dir, store_dir).append(candidates).account(candidates)
    )
    return batch_counts.select(F.col("lot").cast("bigint").alias("batch_id"), "*").drop(
        "lot"
    )


def append_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    commits: int = 3,
    stop_in: int = 2,
) -> DataFrame:
    """Simulate crash recovery: interrupt a load mid-commit, resume it and summarise the store.

    The interrupted commit's files are written but never published. The resumed load relies only
    on the state persisted to disk.
    """
    incoming = read_table(spark, data_dir, "incoming_rows")
    initial_store = open_store(spark, data_dir, store_dir)
    for commit_no, load in enumerate(
        iter_pending_loads(initial_store, incoming, commits), start=1
    ):
        if commit_no == stop_in:
            break
        load.publish()

    store = ObservationStore(spark, initial_store.table.path)
    load_in_commits(store, incoming, commits)
    return inventory.growth_by_feed(store.read(), store.appended())


def revision_upsert(
    spark: SparkSession, data_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Upsert the latest incoming row per key into the current-values table and return the changes.

    A new table is seeded from the observations. The merged version replaces the previous one only
    after it is fully written.
    """
    table = Table(spark, resolve_output_dir(spark, table_dir, "current-values"))
    target = table.read() if table.commits() else read_observations(spark, data_dir)
    merged = revisions.merge_revisions(
        target, read_table(spark, data_dir, "incoming_rows")
    )
    changes = publish(merged, table.path).filter(F.col("action").isNotNull())
    return changes.select(*KEY, "action", "old_value", "value", "row_id")


def lost_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and magnitude of revisions discarded by first-write-wins deduplication."""
    incoming = read_table(spark, data_dir, "incoming_rows")
    return revisions.lost_revisions(incoming, read_observations(spark, data_dir))


def _build_feeds(
    spark: SparkSession,
    data_dir: str,
    downloads_dir: str | None,
    extra_feeds: Sequence[Feed | str],
    half_hourly: bool = True,
    scope: LoadScope = FULL_LOAD,
) -> list[Feed]:
    """Return built-in feeds, then extra feeds. ``area_profiles`` is optional with ``downloads_dir``."""
    sources = list(catalog.INPUT_TABLES)
    if not (
        half_hourly and (downloads_dir or has_table(spark, data_dir, "rte_payloads"))
    ):
        sources.remove(rte.SOURCE)
    if downloads_dir and not has_table(spark, data_dir, "area_profiles"):
        sources.remove(estimates.SOURCE)
    custom_feeds = (
        pkgutil.resolve_name(feed)(spark, data_dir) if isinstance(feed, str) else feed
        for feed in extra_feeds
    )
    return [
        *(scope.feed(spark, name, data_dir, downloads_dir) for name in sources),
        *custom_feeds,
    ]


def _load_all(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    downloads_dir: str | None,
    extra_feeds: Sequence[Feed | str],
    half_hourly: bool = True,
    scope: LoadScope = FULL_LOAD,
) -> Load:
    with scratch_scope():
        feeds = _build_feeds(
            spark, data_dir, downloads_dir, extra_feeds, half_hourly, scope
        )
        return load_feeds(open_store(spark, data_dir, store_dir), feeds)


def _load_feed(
    spark: SparkSession,
    source: str,
    scope: LoadScope,
    data_dir: str,
    downloads_dir: str | None,
    store_dir: str | None,
) -> DataFrame:
    with scratch_scope():
        feed = scope.feed(spark, source, data_dir, downloads_dir)
        load = load_feeds(open_store(spark, data_dir, store_dir), [feed])
    return load.inserted().select(*OBSERVATION_COLUMNS)
