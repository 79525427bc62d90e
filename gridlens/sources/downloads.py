"""Write raw downloads to a landing folder and read them as rows of ``payload_id`` and ``body``."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators.joins import estimate_size_bytes, join_lookup, spread
from gridlens.sources import crowded_folders
from gridlens.storage.files import GLOB_CHAR_PATTERN, StoragePath
from gridlens.storage.scratch import materialize
from gridlens.storage.task_files import resolve_filesystem, whole_file

PAYLOAD_IN_PATH = r"/payload_id=(-?\d+)[./][^/]*$"
FILES_PER_FOLDER = 2_000
SHARDS = "shard=*"
# Parquet table stored alongside the files, holding each download's metadata.
MANIFEST = "_downloads"
# Compression formats that only Spark's built-in reader can decompress.
HADOOP_CODECS = r"\.(deflate|gzip|lz4|snappy|zstd)$"
NULL_LEVEL = "__HIVE_DEFAULT_PARTITION__"


def write_landing_files(downloads: DataFrame, folder: str, extension: str) -> None:
    """Write each non-null body unchanged to a new folder, as a file named by its payload ID.

    Tasks write the files into hash-sharded subfolders, which can later be listed in parallel. Any
    other columns, such as the fetch time and request parameters, are written to a manifest.
    """
    target = StoragePath(downloads.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{folder} exists already.")
    target.make_folder()
    target_uri = target.uri()
    n_shards = downloads.count() // FILES_PER_FOLDER + 1

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(target_uri)
        for batch in batches:
            for shard in batch["shard"].unique():
                fs.create_dir(f"{root}/shard={shard}")
            for shard, payload_id, body in zip(*batch.columns):
                file_name = f"payload_id={payload_id}.{extension}"
                with whole_file(fs, f"{root}/shard={shard}", file_name) as file:
                    file.write(body.as_buffer())
            yield batch.select(["payload_id"])

    shard = F.pmod(F.xxhash64("payload_id"), n_shards).alias("shard")
    bodies = spread(
        downloads.select(shard, "payload_id", "body").filter(F.col("body").isNotNull())
    )
    bodies.mapInArrow(write_files, "payload_id bigint").write.format("noop").mode(
        "append"
    ).save()
    if len(downloads.columns) > 2:
        downloads.drop("body").write.parquet(f"{folder}/{MANIFEST}/rows")


def list_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``payload_id``, ``address`` and size of each landing file without reading it."""
    if not crowded_folders.needs_distributed_listing(spark, folder):
        return list_files_on_driver(spark, [folder]).drop("file")
    return _list_files_with_metadata(spark, folder).select(
        "payload_id", "address", "n_bytes"
    )


def list_files_on_driver(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List files like ``list_landing_files``, but on the driver, for paths with few files.

    ``file`` matches the ``_metadata.file_path`` reported by any scan of that file.
    """
    return spark.read.load(list(paths), "binaryFile").select(
        _derive_payload_id(),
        F.col("path").alias("address"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("n_bytes"),
    )


def find_large_file_paths(
    spark: SparkSession, folder: str, above_bytes: int
) -> list[str]:
    """Return Spark input paths covering all files over ``above_bytes``, and possibly a few more."""
    if not crowded_folders.needs_distributed_listing(spark, folder):
        total_bytes = estimate_size_bytes(spark.read.schema("line string").text(folder))
        return [folder] if total_bytes > above_bytes else []
    escaped_uri = F.regexp_replace("address", GLOB_CHAR_PATTERN, r"\\$0")
    large_files = (
        _list_files_with_metadata(spark, folder)
        .filter(F.col("n_bytes") > above_bytes)
        .select(escaped_uri)
    )
    return [uri for (uri,) in large_files.collect()]


def read_landing_files(
    spark: SparkSession,
    folder: str,
    request: Sequence[str] = (),
    max_bytes: int | None = None,
) -> DataFrame:
    """Read an existing landing folder as one row per file, skipping files over ``max_bytes``.

    ``fetched_at`` and the string columns named in ``request`` come from the manifest. For files
    missing from it, they fall back to the modification time and to partition directories such as
    ``indicator=...``. If a path has no ``payload_id=N``, the modification time is also used as the
    ID, so that earlier downloads still sort first.
    """
    if crowded_folders.needs_distributed_listing(spark, folder):
        files = materialize(
            _list_files_with_metadata(spark, folder, request).drop("address")
        )
        if max_bytes is not None:
            files = files.filter(F.col("n_bytes") <= max_bytes)
        n_files, n_bytes, needs_hadoop_codec = files.agg(
            F.count("*"),
            F.sum("n_bytes"),
            F.bool_or(F.col("path").rlike(HADOOP_CODECS)),
        ).first()
        if not needs_hadoop_codec:
            files = _with_manifest(files, folder, request)
            files = crowded_folders.with_bodies(files, folder, n_files, n_bytes or 0)
            return files.select("payload_id", "fetched_at", *request, "body")

    files = spark.read.schema("body string").text(folder, wholetext=True)
    if max_bytes is not None:
        files = files.filter(F.col("_metadata.file_size") <= max_bytes)
    columns_by_name = {name: files[name] for name in files.columns}
    files = files.select(
        _derive_payload_id(),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        *(
            F.lit(columns_by_name.get(name)).cast("string").alias(name)
            for name in request
        ),
        "body",
    )
    return _with_manifest(files, folder, request)


def _list_files_with_metadata(
    spark: SparkSession, folder: str, request: Sequence[str] = ()
) -> DataFrame:
    """Run a distributed file listing, deriving metadata from paths and modification times."""

    def extract_partition_value(name: str) -> Column:
        escaped = F.regexp_extract("path", rf"/\Q{name}\E=([^/]*)/", 1)
        decoded = F.coalesce(
            F.try_url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B"))), escaped
        )
        return F.when(~decoded.isin("", NULL_LEVEL), decoded).alias(name)

    file_uri = F.concat(F.lit(StoragePath(spark, folder).uri()), "path")
    files = crowded_folders.list_files(spark, folder).withColumns(
        {"address": file_uri, "fetched_at": F.timestamp_millis("modified_ms")}
    )
    metadata_columns = (
        "fetched_at",
        *map(extract_partition_value, request),
        "path",
        "address",
        "n_bytes",
    )
    return files.select(_derive_payload_id("address", "fetched_at"), *metadata_columns)


def _with_manifest(files: DataFrame, folder: str, request: Sequence[str]) -> DataFrame:
    spark = files.sparkSession
    if not StoragePath(spark, f"{folder}/{MANIFEST}").exists():
        return files
    manifest = spark.read.parquet(f"{folder}/{MANIFEST}/rows")
    metadata_columns = [
        name for name in ("fetched_at", *request) if name in manifest.columns
    ]
    manifest_lookup = manifest.select(
        "payload_id", F.struct(*metadata_columns).alias("listed")
    )
    return (
        join_lookup(files, manifest_lookup, ["payload_id"])
        .withColumns(
            {name: F.coalesce(F.col("listed")[name], name) for name in metadata_columns}
        )
        .drop("listed")
    )


def _derive_payload_id(
    path: str = "_metadata.file_path",
    modified_at: str = "_metadata.file_modification_time",
) -> Column:
    id_from_path = F.regexp_extract(path, PAYLOAD_IN_PATH, 1).try_cast("bigint")
    return F.coalesce(id_from_path, F.unix_micros(modified_at)).alias("payload_id")
