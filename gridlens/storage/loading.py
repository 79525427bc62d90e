"""Load feeds and incoming batches into the observation store."""

import logging
from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.operators.instalments import split_into_batches
from gridlens.operators.joins import union_by_name
from gridlens.operators.offers import to_candidates
from gridlens.schema import PRECEDENCE
from gridlens.sources import feed
from gridlens.sources.feed import Feed
from gridlens.storage.scratch import materialize, scratch_scope
from gridlens.storage.store import Load, ObservationStore

log = logging.getLogger(__name__)

# Millions of items can compress into one split, so cap rows per file to bound each task's sort.
ITEMS_PER_FILE = 250_000
LEFT_OUT = (feed.UNREADABLE, feed.DROPPED, feed.SKIPPED)
REPORT_COUNTS = (*LEFT_OUT, "offered", "rejected", "duplicates", "inserted")
REPORT_SCHEMA = ", ".join(
    ["feed string", *(f"{name} bigint" for name in REPORT_COUNTS)]
)


def load_feeds(
    store: ObservationStore,
    feeds: Sequence[Feed | DataFrame],
    loaded_at: datetime | None = None,
) -> Load:
    """Append new rows from the feeds and save a per-feed report with the load.

    Payloads are parsed once, and all feeds share one store scan and one commit. An interrupted run
    therefore changes nothing, and a rerun inserts nothing. If two feeds contain the same key, the
    earlier one takes precedence, so appending a feed never changes what the others insert.
    """
    if not feeds:
        raise ValueError("There is no feed to load.")
    names = [source.name for source in feeds if isinstance(source, Feed)]
    if len(set(names)) < len(names):
        raise ValueError(
            f"Every feed of a load needs a name of its own, unlike {names}."
        )
    with scratch_scope():
        feed_dfs = (
            source.items() if isinstance(source, Feed) else source for source in feeds
        )
        ranked_dfs = (
            df.withColumn(PRECEDENCE, F.lit(rank)) for rank, df in enumerate(feed_dfs)
        )
        items = materialize(
            _nullify_rejected_items(union_by_name(*ranked_dfs)),
            rows_per_file=ITEMS_PER_FILE,
        )
        load = store.prepare(feed.get_accepted_items(items), loaded_at=loaded_at)
        report_df = load.account(items, LEFT_OUT).withColumnRenamed("lot", "feed")
        report_df.write.parquet(load.folder("report"))
    load.publish()
    for row in build_feed_report(load).collect():
        log.info("Loaded %s", row.asDict())
    return load


def build_feed_report(load: Load) -> DataFrame:
    """Return payload and item counts by outcome for each non-empty feed of a ``load_feeds`` run."""
    return load.store.spark.read.schema(REPORT_SCHEMA).parquet(load.folder("report"))


def iter_pending_loads(
    store: ObservationStore, incoming_df: DataFrame, commits: int
) -> Iterator[Load]:
    """Yield a prepared load for each unpublished batch of the input, in ``row_id`` order.

    The caller must publish each load before requesting the next.
    """
    for label, batch_df in split_into_batches(incoming_df, "row_id", commits).items():
        if store.find(label) is None:
            yield store.prepare(to_candidates(batch_df), label)
        else:
            log.info("Rows %s are loaded already", label)


def load_in_commits(
    store: ObservationStore, incoming_df: DataFrame, commits: int
) -> None:
    """Load a large input in several commits, resuming where a previous run stopped."""
    for load in iter_pending_loads(store, incoming_df, commits):
        load.publish()


def _nullify_rejected_items(items: DataFrame) -> DataFrame:
    """Null out the data columns of items that were not accepted, since they are only counted."""
    data_columns = [
        name for name in items.columns if name not in ("lot", "status", "n_items")
    ]
    is_accepted = F.col("status") == feed.ACCEPTED
    return items.withColumns(
        {name: F.when(is_accepted, F.col(name)) for name in data_columns}
    )
