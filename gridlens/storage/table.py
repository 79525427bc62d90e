"""Parquet tables with atomic commits.

Each write goes to its own directory and becomes visible only once an empty marker file with the
same name exists. A job that fails midway leaves the table unchanged, and nothing is overwritten.
Markers of superseded commits are archived by label to keep the listing short for readers. A table
supports only one writer at a time.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridlens.storage.files import StoragePath

ROWS_DIR = "rows"
# Commits are numbered from 1, so replacing from this number onward supersedes all of them.
EVERYTHING = 0


@dataclass(frozen=True)
class Commit:
    """A single write. If ``replaces`` is set, it supersedes the commits from that number onward."""

    number: int
    replaces: int | None
    token: str
    label: str

    @property
    def name(self) -> str:
        """The name of both the commit's directory and its marker file."""
        operation = "add" if self.replaces is None else f"replace{self.replaces or ''}"
        return f"{self.number:08d}-{operation}-{self.token}-{self.label}"

    @classmethod
    def from_name(cls, name: str) -> "Commit":
        """Parse a commit from its marker file name."""
        number, operation, token, label = name.split("-", 3)
        replaces = (
            None
            if operation == "add"
            else int(operation.removeprefix("replace") or EVERYTHING)
        )
        return cls(int(number), replaces, token, label)


class Table:
    """A table stored as a directory of commits. If omitted, ``schema`` is inferred from the files."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema

    def commits(self) -> list[Commit]:
        """Return the active commits, oldest first."""
        return _get_active_commits(self._markers("_commits"))

    def history(self) -> list[Commit]:
        """Return every commit ever published, oldest first. This list grows without bound."""
        labels = StoragePath(self.spark, f"{self.path}/_history").children()
        marker_dirs = ["_commits", *(f"_history/{label}" for label in labels)]
        commits = [
            commit for marker_dir in marker_dirs for commit in self._markers(marker_dir)
        ]
        return sorted(commits, key=lambda commit: commit.number)

    def find(self, label: str | None) -> Commit | None:
        """Return the published commit with this label, if any, even if it has been superseded."""
        if label is None:
            return None
        candidates = self._markers("_commits") + self._markers(
            f"_history/{_validate_label(label)}"
        )
        return next((commit for commit in candidates if commit.label == label), None)

    def begin(self, label: str | None = None, replaces: int | None = None) -> Commit:
        """Begin the next commit. Its files are not visible to readers until it is published."""
        number = _next_commit_number(self.commits())
        return Commit(
            number, replaces, uuid4().hex[:12], _validate_label(label or "unlabelled")
        )

    def folder(self, commit: Commit, dataset: str = ROWS_DIR) -> str:
        """Return the path of a commit's rows, or of another dataset published with them."""
        return f"{self.path}/{commit.name}/{dataset}"

    def publish(self, commit: Commit) -> None:
        """Make a staged commit visible, or raise if the table has changed since it began."""
        markers = self._markers("_commits")
        if _next_commit_number(markers) != commit.number:
            raise RuntimeError(
                f"Another writer changed {self.path}; run this job again."
            )
        StoragePath(self.spark, f"{self.path}/_commits/{commit.name}").create()
        for superseded in set(markers) - set(_get_active_commits([*markers, commit])):
            marker = StoragePath(self.spark, f"{self.path}/_commits/{superseded.name}")
            marker.move_to(f"{self.path}/_history/{superseded.label}/{superseded.name}")

    def read(self, *commits: Commit) -> DataFrame:
        """Read the given commits, defaulting to the table's current snapshot."""
        paths = [self.folder(commit) for commit in commits or self.commits()]
        if self.schema is not None:
            return self.spark.read.schema(self.schema).parquet(*paths)
        if not paths:
            raise FileNotFoundError(f"Nothing has been published in {self.path}.")
        return self.spark.read.parquet(*paths)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows. This is a no-op if the label has already been published."""
        if self.find(label) is None:
            self._write(df, self.begin(label))

    def replace(self, df: DataFrame, split_by: str | None = None) -> None:
        """Replace the table's contents, optionally partitioning by the ``split_by`` column."""
        self._write(df, self.begin(replaces=EVERYTHING), split_by)

    def _write(
        self, df: DataFrame, commit: Commit, split_by: str | None = None
    ) -> None:
        df.write.parquet(self.folder(commit), partitionBy=split_by)
        self.publish(commit)

    def _markers(self, marker_dir: str) -> list[Commit]:
        names = StoragePath(self.spark, f"{self.path}/{marker_dir}").children()
        return [Commit.from_name(name) for name in names]


def _get_active_commits(commits: list[Commit]) -> list[Commit]:
    active: list[Commit] = []
    for commit in commits:
        if commit.replaces is not None:
            active = [earlier for earlier in active if earlier.number < commit.replaces]
        active.append(commit)
    return active


def _next_commit_number(commits: list[Commit]) -> int:
    return commits[-1].number + 1 if commits else 1


def _validate_label(label: str) -> str:
    if not re.fullmatch(r"[\w-]+", label):
        raise ValueError(
            f"A label takes letters, digits, '_' and '-' only, not {label!r}."
        )
    return label


class UpsertTable(Table):
    """A keyed merge-on-read table: updates are appended, then combined by ``merge`` at read time.

    The cost of an update scales with its own size, not the table's. ``merge`` must be associative
    and preserve the schema. The table is compacted at ``max_commits`` commits, which bounds the
    number of rows per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        max_commits: int = 32,
    ):
        super().__init__(spark, path, schema)
        self._merge = merge
        self._max_commits = max_commits

    def current(self) -> DataFrame:
        """Return the merged table, with one row per key."""
        return self._merge(self.read())

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Upsert rows into the table. Passing a label makes the write idempotent."""
        self.append(df, label)
        if len(self.commits()) >= self._max_commits:
            self.replace(self.current())


def publish(df: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and read the published rows back."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df, split_by=split_by)
    return table.read().select(*df.columns)
