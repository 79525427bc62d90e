"""Write web pages to WARC archives and read archives in parallel splits.

Tasks use Arrow filesystems, so the folder can be on a shared mount, HDFS, S3, GCS or Azure.
"""

import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridlens.llm.columns import null_to_empty
from gridlens.llm.warc_format import Archive, encode_record
from gridlens.operators.joins import join_lookup
from gridlens.storage.files import StoragePath
from gridlens.storage.scratch import materialize
from gridlens.storage.task_files import resolve_filesystem, whole_file

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)
# WARC 1.1 profile for a revisit record whose payload digest matches an earlier record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Placeholder for a missing URL, since WARC-Target-URI is required.
NO_URL = "urn:gridlens:no-url"
BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row to ``.warc.gz`` files in a new or empty folder.

    The payload is the UTF-8 encoded ``html``, or empty if that is null. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is written as a response
    and the rest as revisits. Rows with a null ID are always responses, and duplicate rows are each
    written. Spaces and control characters in URLs are percent-encoded. There is no page size
    limit, other columns are not archived, and empty input produces a folder with no records.

    File writes are atomic and idempotent: a retried task overwrites its file with the same records.
    """
    output_dir = StoragePath(pages.sparkSession, folder)
    if output_dir.children():
        raise FileExistsError(f"{folder} is not empty.")
    output_dir.make_folder()
    payload = null_to_empty("html").cast("binary")
    payloads_df = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    originals_df = (
        payloads_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min("page_id").alias("first_id"),
            F.min_by("url", "page_id").alias("first_url"),
            F.count("page_id").alias("n_pages"),
        )
        .where("n_pages > 1")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    joined_df = join_lookup(payloads_df, materialize(originals_df), ["digest"])
    files_df = joined_df.mapInArrow(
        partial(_write_file, output_dir.uri(), date), "name string"
    )
    files_df.write.format("noop").mode("append").save()
    StoragePath(pages.sparkSession, f"{folder}/_SUCCESS").create()


def read_records(
    spark: SparkSession,
    folder: str,
    split_bytes: int | None = None,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read all ``.warc.gz`` files under a folder into a DataFrame with ``RECORD_SCHEMA``.

    Header names are lowercased. Files are divided into splits of ``split_bytes``, which defaults
    to Spark's split size. Each task scans its split for the gzip magic bytes, accepts a candidate
    only if it decodes to WARC records, and reads the records that start in the split. A corrupt
    record fails the job unless ``skip_damaged`` is set, which resumes at the next valid record.
    """
    sql_conf = spark._jsparkSession.sessionState().conf()
    split_bytes = split_bytes or sql_conf.filesMaxPartitionBytes()
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    offsets = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes)
    )
    splits_df = files_df.select("path", "length", F.explode(offsets).alias("start"))
    n_bytes = files_df.agg(F.sum("length")).first()[0] or 0
    n_tasks = max(n_bytes // split_bytes + 1, spark.sparkContext.defaultParallelism)
    read_fn = partial(_read_splits, split_bytes, skip_damaged)
    return splits_df.repartition(n_tasks).mapInArrow(
        read_fn, from_arrow_schema(RECORD_SCHEMA)
    )


def extract_pages(records: DataFrame, **content: Column) -> DataFrame:
    """Extract ``page_id, url, record_type, refers_to`` and content from responses and revisits.

    ``content`` maps column names to expressions over a response's ``payload`` and defaults to the
    decoded ``html``. A revisit inherits these values from the response whose page ID is in
    ``refers_to``, or gets nulls if that response is missing from ``records``. Records written by
    other tools have a null ``page_id``.
    """
    content = content or {"html": F.make_valid_utf8(F.col("payload").cast("string"))}
    headers = F.col("headers")
    is_response = F.col("record_type") == "response"
    captures = materialize(
        records.where(F.col("record_type").isin("response", "revisit")).select(
            headers["warc-page-id"].try_cast("bigint").alias("page_id"),
            F.nullif(headers["warc-target-uri"], F.lit(NO_URL)).alias("url"),
            "record_type",
            F.when(is_response, headers["warc-record-id"])
            .otherwise(headers["warc-refers-to"])
            .alias("response_id"),
            *(F.when(is_response, expr).alias(name) for name, expr in content.items()),
        )
    )
    responses = captures.where(is_response)
    revisits = captures.where(~is_response).drop(*content)
    referenced_responses = (
        responses.join(
            revisits.select("response_id").distinct(), "response_id", "left_semi"
        )
        .select("response_id", F.col("page_id").alias("refers_to"), *content)
        .dropDuplicates(["response_id"])
    )
    return (
        join_lookup(revisits, referenced_responses, ["response_id"])
        .unionByName(responses, allowMissingColumns=True)
        .drop("response_id")
    )


def _write_file(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    fs, path = resolve_filesystem(folder)
    filename = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(folder, filename),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    with whole_file(fs, path, filename) as out:
        out.write(
            encode_record(
                headers, b"software: gridlens\r\nformat: WARC File Format 1.1\r\n"
            )
        )
        for page in chain([first_page], pages):
            out.write(_encode_page(page, date))
    yield pa.record_batch({"name": [filename]})


def _encode_page(page: dict, date: str) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = HTTP_HEAD % len(page["payload"])
    if page["page_id"] is None or page["first_id"] in (None, page["page_id"]):
        return encode_record(headers, http_head + page["payload"])
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(page["first_id"], page["digest"]),
        "WARC-Refers-To-Target-URI": _encode_target_uri(page["first_url"]),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(headers | revisit_headers, http_head)


def _record_id(*parts) -> str:
    return f"<{uuid5(NAMESPACE_URL, '/'.join(map(str, parts))).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else NO_URL
    )


def _read_splits(
    split_bytes: int, skip_damaged: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        fs, path = resolve_filesystem(split["path"])
        start = split["start"]
        stop = min(split["start"] + split_bytes, split["length"])
        with io.BufferedReader(fs.open_input_file(path), BATCH_BYTES) as file:
            records = Archive(file, split["length"], skip_damaged).records(start, stop)
            try:
                yield from _batch_records(split["path"], records)
            except ValueError as exc:
                raise ValueError(f"{split['path']}: {exc}") from exc


def _batch_records(path: str, records) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for record in records:
        record_type = record.headers["warc-type"]
        row = (path, record.start, record_type, record.headers, *record.split_block())
        rows.append(dict(zip(RECORD_SCHEMA.names, row)))
        buffered_bytes += len(record.block) + record.stop - record.start
        if buffered_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
