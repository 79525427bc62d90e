"""Distributed listing and reading of folders with many small files.

Spark's file readers collect every file's status on the driver for each scan and launch a task for
every few dozen files. Here the listing is a DataFrame, and reads are balanced across tasks.
File selection matches Spark's readers: non-hidden, non-empty files in the folder itself or under
``name=value`` partition directories.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.tasks import register_pickle_by_value
from gridlens.storage.files import StoragePath
from gridlens.storage.task_files import resolve_filesystem

register_pickle_by_value(__name__)

MAX_FILES_ON_DRIVER = 500
BYTES_PER_TASK = 32 << 20
# Estimated cost of opening a file, expressed as bytes read.
OPEN_COST_BYTES = 8 << 10
BYTES_PER_BATCH = 4 << 20
ENTRIES_PER_BATCH = 10_000
# Directories have a null size and mtime. ``path`` is relative to the root, with a leading slash.
ENTRY = "path string, n_bytes bigint, modified_ms bigint"


def needs_distributed_listing(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder has too many files for the driver and tasks can read it directly.

    Listing stops at the subfolder where the file count exceeds the limit.
    """
    try:
        filesystem, root = resolve_filesystem(StoragePath(spark, folder).uri())
        return any(islice(_walk(filesystem, root), MAX_FILES_ON_DRIVER, None))
    except (OSError, pa.ArrowException):
        # Fall back to Spark's readers, which may still resolve the path and will raise if not.
        return False


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one ``ENTRY`` row per file, listing subfolders in parallel across tasks."""
    uri = StoragePath(spark, folder).uri()

    def list_top_level(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(uri)
        return _to_record_batches(root, _children(filesystem, root))

    def expand_subfolders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(uri)
        for batch in batches:
            yield batch.filter(batch["n_bytes"].is_valid())
            for path in batch["path"].filter(batch["n_bytes"].is_null()).to_pylist():
                yield from _to_record_batches(root, _walk(filesystem, root + path))

    entries = spark.range(1, numPartitions=1).mapInArrow(list_top_level, ENTRY)
    return entries.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        expand_subfolders, ENTRY
    )


def with_bodies(
    listing: DataFrame, folder: str, n_files: int, n_bytes: int
) -> DataFrame:
    """Add each listed file's content as ``body``, decompressing based on the file extension."""
    spark = listing.sparkSession
    uri = StoragePath(spark, folder).uri()
    n_cores = spark.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(
        (n_bytes + n_files * OPEN_COST_BYTES) / BYTES_PER_TASK / n_cores
    )

    def read_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_filesystem(uri)
        for batch in batches:
            bodies, buffered_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), start=1):
                with filesystem.open_input_stream(root + path) as file:
                    bodies.append(file.read())
                buffered_bytes += len(bodies[-1])
                if buffered_bytes >= BYTES_PER_BATCH or end == len(batch):
                    batch_slice = batch[end - len(bodies) : end]
                    yield batch_slice.append_column(
                        "body", pa.array(bodies, pa.binary())
                    )
                    bodies, buffered_bytes = [], 0

    schema = listing.withColumn("body", F.lit(None).cast("binary")).schema
    bodies = listing.repartition(n_cores * max(tasks_per_core, 1), "path").mapInArrow(
        read_bodies, schema
    )
    return bodies.withColumn("body", F.col("body").cast("string"))


def _children(filesystem: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    for entry in filesystem.get_file_info(fs.FileSelector(folder)):
        name = entry.base_name
        if name.startswith("." if "=" in name else (".", "_")) or name.endswith(
            "._COPYING_"
        ):
            continue
        if entry.size if entry.is_file else "=" in name:
            yield entry


def _walk(filesystem: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    for entry in _children(filesystem, folder):
        yield from [entry] if entry.is_file else _walk(filesystem, entry.path)


def _to_record_batches(
    root: str, entries: Iterable[fs.FileInfo]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"path": pa.string(), "n_bytes": pa.int64(), "modified_ms": pa.int64()}
    )
    while chunk := list(islice(entries, ENTRIES_PER_BATCH)):
        paths = [entry.path.removeprefix(root) for entry in chunk]
        mtimes_ms = [
            entry.mtime_ns // 1_000_000 if entry.is_file else None for entry in chunk
        ]
        yield pa.record_batch(
            [paths, [entry.size for entry in chunk], mtimes_ms], schema=schema
        )
