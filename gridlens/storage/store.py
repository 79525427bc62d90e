"""The observation store: an append-only table that keeps the first row written for each key.

The cost of a load or request scales with the data it accesses. Large commits are partitioned by
metric and period (see ``layout``), and readers prune the partitions they do not need (see
``reach``). Small commits are stored in a few files and pruned as a whole by their date range.

Commits of similar size are compacted once enough have accumulated, so the commit count and write
amplification grow only logarithmically with the size of the store.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.operators.joins import estimate_size_bytes, union_by_name
from gridlens.operators.offers import (
    first_new,
    cast_to_schema,
    has_required_fields,
    provenance_columns,
    rejected,
    stored_near,
)
from gridlens.operators.selection import ObservationRequest
from gridlens.schema import (
    OBSERVATION_SCHEMA,
    PROVENANCE_SCHEMA,
    STORED_COLUMNS,
    STORED_SCHEMA,
)
from gridlens.session import small_sorts
from gridlens.storage import layout
from gridlens.storage.files import StoragePath
from gridlens.storage.layout import PartitionFilter
from gridlens.storage.reach import RequestPartitionFilter, BatchPartitionFilter
from gridlens.storage.scratch import ROW_GROUP_OPTIONS, scratch_scope
from gridlens.storage.table import EVERYTHING, Commit, Table

ROW_SCHEMA = f"{STORED_SCHEMA}, {PROVENANCE_SCHEMA}"
REJECTED_SCHEMA = f"{PROVENANCE_SCHEMA}, {OBSERVATION_SCHEMA}, reason string"
# Sort order within a metric, so that common filters can skip data using Parquet statistics.
SERIES_ORDER = ("country_code", "timestamp", "source")
# Below this size, a full scan of a commit is cheaper than opening a file per metric and period.
MIN_ROWS_TO_PARTITION = 2_000_000
COMMITS_PER_MERGE = 8
# Approximate Parquet size of one observation. Candidates may not come from files of known size.
BYTES_PER_OFFER = 16


@dataclass(frozen=True)
class CommitSummary:
    """Metadata stored alongside a commit so that readers need not scan its rows to compute it."""

    n_rows: int
    last_id: int
    has_folders: bool = False
    first_day: str = layout.FIRST_DAY
    last_day: str = layout.LAST_DAY


@dataclass(frozen=True)
class Load:
    """The files written by a single append."""

    store: "ObservationStore"
    commit: Commit

    def publish(self) -> None:
        """Publish the load to the store and compact recent commits if needed."""
        self.store.table.publish(self.commit)
        self.store.merge_recent()

    def folder(self, dataset: str) -> str:
        """Return the path of a dataset stored alongside this load's rows."""
        return self.store.table.folder(self.commit, dataset)

    def inserted(self) -> DataFrame:
        """Return the rows inserted by this load, with their provenance."""
        return self.store.rows_of([self.commit])

    def rejected(self) -> DataFrame:
        """Return the rejected candidates with their rejection reasons."""
        spark = self.store.spark
        path = self.folder("rejected")
        existing_paths = [path] if StoragePath(spark, path).exists() else []
        return spark.read.schema(REJECTED_SCHEMA).parquet(*existing_paths)

    def account(
        self, items: DataFrame, excluded_statuses: Sequence[str] = ()
    ) -> DataFrame:
        """Count the candidate, rejected, duplicate and inserted rows per ``lot``.

        ``items`` holds either the candidates or a feed's items. Feed items with a ``status`` in
        ``excluded_statuses`` were never candidates and are counted under that status.
        """
        status, weight = (
            (F.col("status"), F.col("n_items")) if excluded_statuses else ("offered", 1)
        )
        outcomes_df = union_by_name(
            *(
                df.select("lot", F.lit(outcome).alias("outcome"), F.lit(n).alias("n"))
                for df, outcome, n in [
                    (items, status, weight),
                    (self.rejected(), "rejected", 1),
                    (self.inserted(), "inserted", 1),
                ]
            )
        )
        counts_df = outcomes_df.groupBy("lot").agg(
            *(
                F.sum(
                    F.when(F.col("outcome") == outcome, F.col("n")).otherwise(0)
                ).alias(outcome)
                for outcome in (*excluded_statuses, "offered", "rejected", "inserted")
            )
        )
        n_duplicates = F.col("offered") - F.col("rejected") - F.col("inserted")
        return counts_df.select(
            "lot",
            *excluded_statuses,
            "offered",
            "rejected",
            n_duplicates.alias("duplicates"),
            "inserted",
        )


class ObservationStore:
    """An observation store at ``path``, created by its first load.

    ``base`` is a Parquet table of stored observations that seeds a new store. It is referenced in
    place rather than copied, and the store persists that reference, so it must not change.
    """

    def __init__(self, spark: SparkSession, path: str, base: str | None = None):
        self.spark = spark
        self.table = Table(spark, path, ROW_SCHEMA)
        pointer_file = StoragePath(spark, f"{path}/_base")
        if base is not None and not pointer_file.exists():
            if self.table.commits():
                raise ValueError(
                    f"The store at {path} has loads and cannot start as {base}."
                )
            temp_file = StoragePath(spark, f"{path}/_base-{uuid4().hex}")
            temp_file.create(StoragePath(spark, base).uri())
            temp_file.move_to(pointer_file.uri())
        self._base = [pointer_file.read_text()] if pointer_file.exists() else []

    def exists(self) -> bool:
        """Return whether the store has a base table or a published load."""
        return bool(self._base or self.table.commits())

    def read(self, *requests: ObservationRequest) -> DataFrame:
        """Return a snapshot of all observations, or of those that match any of the requests.

        Later loads do not affect the returned DataFrame. Filtering it on ``metric`` prunes
        partitions automatically; a time range only does so when passed as a request.
        """
        return self._observations(
            RequestPartitionFilter(requests) if requests else PartitionFilter()
        )

    def read_near(self, candidates_df: DataFrame) -> DataFrame:
        """Return the observations to deduplicate the candidates against; see ``stored_near``."""
        return stored_near(
            self._observations(BatchPartitionFilter(candidates_df)), candidates_df
        )

    def appended(self) -> DataFrame:
        """Return the rows loaded on top of the base table, with their provenance."""
        return self.rows_of(self.table.commits()).filter(
            F.col("arrival_position").isNotNull()
        )

    def rows_of(
        self,
        commits: Sequence[Commit],
        base: Sequence[str] = (),
        partition_filter: PartitionFilter | None = None,
    ) -> DataFrame:
        """Return the rows of the given commits that match the filter, with their provenance."""
        partition_filter, unpartitioned_paths, scans = (
            partition_filter or PartitionFilter(),
            list(base),
            [],
        )
        for commit in commits:
            path = self.table.folder(commit)
            summary = self._summary(commit)
            if summary.has_folders:
                scans += layout.scan_partitions(
                    self.spark, path, ROW_SCHEMA, partition_filter
                )
            elif summary.n_rows and partition_filter.meets(
                None, summary.first_day, summary.last_day
            ):
                unpartitioned_paths.append(path)
        if unpartitioned_paths or not scans:
            scans.append(_scan(self.spark, unpartitioned_paths))
        return union_by_name(
            *(df.drop("period").filter(partition_filter.rows()) for df in scans)
        )

    def folders(self) -> DataFrame:
        """Return the row count and time range per metric and period of the partitioned commits."""
        commits = [
            commit
            for commit in self.table.commits()
            if self._summary(commit).has_folders
        ]
        scans = [_scan(self.spark, []).withColumn("period", F.lit(None).cast("string"))]
        for commit in commits:
            scans += layout.scan_partitions(
                self.spark, self.table.folder(commit), ROW_SCHEMA, PartitionFilter()
            )
        return (
            union_by_name(*scans)
            .groupBy(*layout.PARTITION_COLUMNS)
            .agg(
                F.count("*").alias("n_rows"),
                F.min("timestamp").alias("first_timestamp"),
                F.max("timestamp").alias("last_timestamp"),
            )
        )

    def loads(self) -> list[Load]:
        """Return all published loads, oldest first."""
        return [
            Load(self, commit)
            for commit in self.table.history()
            if commit.replaces is None
        ]

    def find(self, label: str | None) -> Load | None:
        """Return the published load with this label, if any."""
        commit = self.table.find(label)
        return commit and Load(self, commit)

    def prepare(
        self,
        candidates_df: DataFrame,
        label: str | None = None,
        loaded_at: datetime | None = None,
    ) -> Load:
        """Stage the new and the rejected candidates without publishing them.

        The candidates are read more than once; materialize them first if they are costly to compute.
        """
        load = Load(self, self.table.begin(label))
        batch_filter = BatchPartitionFilter(candidates_df)
        valid_df = candidates_df.filter(has_required_fields())
        if batch_filter.n_rejected:
            rejected(candidates_df).write.parquet(load.folder("rejected"))
        load_time = (
            F.current_timestamp()
            if loaded_at is None
            else utc.timestamp_literal(loaded_at)
        )
        last_id = self._last_id()
        audit_columns = {
            "id": F.monotonically_increasing_id() + (last_id + 1),
            "created_at": load_time,
        }
        stored_df = self._observations(batch_filter)
        n_bytes = (
            estimate_size_bytes(stored_df) + batch_filter.n_offers * BYTES_PER_OFFER
        )
        with scratch_scope(), small_sorts(self.spark, n_bytes):
            new_df = first_new(valid_df, stored_near(stored_df, valid_df))
            if batch_filter.n_offers >= MIN_ROWS_TO_PARTITION:
                new_df = layout.assign_partitions(new_df, valid_df)
            self._write(load.commit, new_df.withColumns(audit_columns), last_id)
        return load

    def append(
        self,
        candidates_df: DataFrame,
        label: str | None = None,
        loaded_at: datetime | None = None,
    ) -> Load:
        """Insert the first candidate per new key, or return the existing load for this label."""
        load = self.find(label)
        if load is None:
            load = self.prepare(candidates_df, label, loaded_at)
            load.publish()
        return load

    def insert(self, df: DataFrame, arrival: str | None = None) -> DataFrame:
        """Append any DataFrame with observation columns and return its row counts by outcome.

        ``arrival`` names an integer column that gives the arrival order. Without it, rows that
        share a key are ranked by their other columns.
        """
        arrival_order = F.lit(0) if arrival is None else F.col(arrival)
        candidates_df = cast_to_schema(
            df, provenance_columns(F.lit("insert"), arrival_order)
        )
        return self.append(candidates_df).account(candidates_df).drop("lot")

    def merge_recent(self) -> None:
        """Compact the longest run of latest commits in which none is larger than the rest combined.

        The first compaction also includes a large base table, which every load must scan until then.
        """
        commits = self.table.commits()
        if len(commits) < COMMITS_PER_MERGE:
            return
        if _scan(self.spark, self._live_base(commits)).count() >= MIN_ROWS_TO_PARTITION:
            return self.compact()
        sizes = [self._summary(commit).n_rows + 1 for commit in commits]
        for start in range(len(commits) - COMMITS_PER_MERGE + 1):
            if 2 * max(sizes[start:]) <= sum(sizes[start:]):
                oldest = commits[start]
                replaces = oldest.number if oldest.replaces is None else oldest.replaces
                return self._rewrite(self.rows_of(commits[start:]), replaces)

    def compact(self, rows_per_folder: int | None = None) -> None:
        """Rewrite the base table and all loads as a single commit.

        The commit is partitioned if it is large or ``rows_per_folder`` sets a target partition size.
        """
        commits = self.table.commits()
        self._rewrite(
            self.rows_of(commits, self._live_base(commits)), EVERYTHING, rows_per_folder
        )

    def _rewrite(
        self, df: DataFrame, replaces: int, rows_per_folder: int | None = None
    ) -> None:
        commit = self.table.begin(replaces=replaces)
        with scratch_scope():
            if rows_per_folder or df.count() >= MIN_ROWS_TO_PARTITION:
                df = layout.assign_partitions(df, df, rows_per_folder)
            else:
                df = df.coalesce(1)
            self._write(commit, df, self._last_id())
        self.table.publish(commit)

    def _write(self, commit: Commit, df: DataFrame, last_id: int) -> None:
        """Write rows, partitioned if they have a ``period``, and collect statistics in one pass."""
        is_partitioned = "period" in df.columns
        write_stats = Observation()
        partition_columns = layout.PARTITION_COLUMNS if is_partitioned else ()
        agg_exprs = {
            "n_rows": F.count(F.lit(1)),
            "last_id": F.greatest(F.max("id"), F.lit(last_id)),
            "first_day": layout.format_utc_date(F.min("timestamp")),
            "last_day": layout.format_utc_date(F.max("timestamp")),
        }
        observed_df = df.observe(
            write_stats, *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        sort_columns = (
            *partition_columns,
            layout.SHARED_NAME if is_partitioned else "metric",
            *SERIES_ORDER,
        )
        writer = observed_df.sortWithinPartitions(*sort_columns).write.options(
            **ROW_GROUP_OPTIONS
        )
        writer.parquet(self.table.folder(commit), partitionBy=partition_columns)
        summary = CommitSummary(has_folders=is_partitioned, **write_stats.get)
        self._summary_file(commit).create(json.dumps(asdict(summary)))

    def _observations(self, partition_filter: PartitionFilter) -> DataFrame:
        commits = self.table.commits()
        return self.rows_of(commits, self._live_base(commits), partition_filter).select(
            *STORED_COLUMNS
        )

    def _live_base(self, commits: list[Commit]) -> list[str]:
        return [] if commits and commits[0].replaces == EVERYTHING else list(self._base)

    def _last_id(self) -> int:
        if commits := self.table.commits():
            return self._summary(commits[-1]).last_id
        return _scan(self.spark, self._base).agg(F.max("id")).first()[0] or 0

    def _summary(self, commit: Commit) -> CommitSummary:
        metadata = json.loads(self._summary_file(commit).read_text())
        field_names = {field.name for field in fields(CommitSummary)}
        return CommitSummary(
            **{name: value for name, value in metadata.items() if name in field_names}
        )

    def _summary_file(self, commit: Commit) -> StoragePath:
        return StoragePath(self.spark, self.table.folder(commit, "summary.json"))


def _scan(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    return spark.read.schema(ROW_SCHEMA).parquet(*folders, recursiveFileLookup=True)
