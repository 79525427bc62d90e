"""Read a folder of CSV files with differing headers, splitting large files across tasks.

A small file is read as a single row, including its header. A large file is split into byte ranges
like any text file, so most of its tasks never see the header. Its first line is therefore read up
front, and the resulting column layout is joined to the file's lines. No file is scanned twice.
"""

import io
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.tasks import register_pickle_by_value
from gridlens.operators.joins import join_lookup, union_by_name
from gridlens.sources.csv_bodies import (
    fields_of,
    parse_header_layout,
    map_fields_to_columns,
    split_lines,
)
from gridlens.sources.downloads import (
    list_files_on_driver,
    find_large_file_paths,
    read_landing_files,
)
from gridlens.storage.scratch import materialize
from gridlens.storage.task_files import resolve_filesystem

register_pickle_by_value(__name__)

LARGE_FILE_BYTES = 16 << 20
# Spark's CSV reader skips each file's header in whichever task reads it. These options disable all
# other parsing, so lines are split into fields by the same rules as for small files.
WHOLE_LINES = {"header": True, "lineSep": "\n", "sep": "\uffff\ufffe", "quote": ""}
# A line's position is its split offset shifted left by this many bits, plus its task row index.
ROW_BITS = 22


def scan_lines(
    spark: SparkSession, folder: str, columns: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Read a landing folder's files into the ``split_lines`` schema. The folder must exist.

    In large files, ``position`` is increasing but not consecutive, and whitespace-only lines are
    treated as empty rather than malformed.
    """
    small_file_lines = split_lines(
        read_landing_files(spark, folder, max_bytes=LARGE_FILE_BYTES), columns, required
    )
    if not (paths := find_large_file_paths(spark, folder, LARGE_FILE_BYTES)):
        return small_file_lines
    first_line_udf = F.udf(
        _read_first_line, "string", useArrow=False
    ).asNondeterministic()
    headers = materialize(
        list_files_on_driver(spark, paths)
        .filter(F.col("n_bytes") > LARGE_FILE_BYTES)
        .withColumn("header", first_line_udf("address"))
        .select("file", "payload_id", fields_of(F.col("header")).alias("header"))
        .withColumns(parse_header_layout(F.col("header"), columns, required))
        .drop("header")
    )
    lines = join_lookup(
        _read_data_lines(spark, paths), headers.filter("readable"), ["file"], "inner"
    )
    large_file_lines = union_by_name(
        lines.withColumn("fields", fields_of(F.col("line"))),
        headers.filter("!readable"),
    )
    return small_file_lines.unionByName(
        map_fields_to_columns(large_file_lines, columns)
    )


def _read_data_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    lines = spark.read.schema("line string").options(**WHOLE_LINES).csv(paths)
    line = F.col("line")
    split_start = F.col("_metadata.file_block_start")
    row_in_task = F.monotonically_increasing_id() % (1 << 33)
    return lines.filter(F.col("_metadata.file_size") > LARGE_FILE_BYTES).select(
        F.col("_metadata.file_path").alias("file"),
        (F.shiftleft(split_start, ROW_BITS) + row_in_task).alias("position"),
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line"),
    )


def _read_first_line(address: str) -> str | None:
    """Return a file's first non-empty line, typically reading only its first few kilobytes."""
    filesystem, path = resolve_filesystem(address)
    with io.TextIOWrapper(
        filesystem.open_input_stream(path), "utf-8-sig", "replace", "\n"
    ) as file:
        lines = (line.removesuffix("\n").removesuffix("\r") for line in file)
        return next(filter(None, lines), None)
