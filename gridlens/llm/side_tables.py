"""Side tables that each task reads in batches directly from shared storage.

Unlike a broadcast, a side table never passes through the driver and can be of any size. Unlike a
join input, it is stored once regardless of how many tasks read it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame

from gridlens.storage.files import StoragePath
from gridlens.storage.scratch import new_scratch_path
from gridlens.storage.task_files import resolve_filesystem


class SideTable(NamedTuple):
    """A handle to a written table. Only its URI has to be sent to tasks."""

    address: str

    def batches(
        self, n_rows: int, split: int = 0, n_splits: int = 1
    ) -> Iterator[pa.RecordBatch]:
        """Yield record batches from all files, or from one round-robin split of the files."""
        filesystem, table_dir = resolve_filesystem(self.address)
        entries = filesystem.get_file_info(fs.FileSelector(table_dir))
        paths = sorted(
            entry.path for entry in entries if entry.base_name.startswith("part-")
        )
        for path in paths[split::n_splits]:
            with pq.ParquetFile(
                path, filesystem=filesystem, buffer_size=1 << 20
            ) as file:
                yield from file.iter_batches(n_rows, use_threads=False)


def write_side_table(df: DataFrame) -> tuple[SideTable, DataFrame]:
    """Write ``df`` to a scratch path and return a task-side handle and a DataFrame reading it."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "side-table")
    df.write.parquet(path, compression="snappy")
    return SideTable(StoragePath(spark, path).uri()), spark.read.schema(
        df.schema
    ).parquet(path)
