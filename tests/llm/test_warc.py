"""Test WARC round trips, input splits, nested archives and corrupt records."""

import gzip
import io
import random

import pytest
from pyspark.errors import PythonException

from gridlens.llm import warc
from gridlens.llm.warc_format import Archive, encode_record
from tests.support import values

PAGE_SCHEMA = "page_id bigint, url string, html string"
LONG, SHORT = "<p>é</p>" + "x" * 91, "y" * 99


def member(block: bytes) -> bytes:
    return encode_record({"WARC-Type": "resource"}, block)


def read_in_splits(
    content: bytes, split_bytes: int, skip_damaged: bool = False
) -> list[bytes]:
    archive = Archive(io.BytesIO(content), len(content), skip_damaged)
    ranges = [
        (start, min(start + split_bytes, len(content)))
        for start in range(0, len(content), split_bytes)
    ]
    return [
        record.block for byte_range in ranges for record in archive.records(*byte_range)
    ]


@pytest.mark.parametrize("split", [1, 2, 7, 100, 10**6])
def test_each_record_is_read_by_exactly_one_split(split):
    blocks = [
        b"",
        b"\r\n\r\n",
        b"\x1f\x8b\x08" + random.Random(0).randbytes(300),
        b"end",
    ]
    assert read_in_splits(b"".join(map(member, blocks)), split) == blocks


@pytest.mark.parametrize("n_inner", [3, 200])
def test_nested_archive_is_not_parsed_as_records(n_inner):
    rng = random.Random(1)
    inner = [member(rng.randbytes(900)) for _ in range(n_inner)]
    blocks = [b"first", b"".join(inner), b"last"]
    stored = gzip.compress(gzip.decompress(member(blocks[1])), compresslevel=0)
    assert inner[1] in stored
    assert read_in_splits(member(blocks[0]) + stored + member(blocks[2]), 700) == blocks


@pytest.mark.parametrize("split", [10, 10**6])
def test_corrupt_records_raise_unless_skipping_is_enabled(split):
    first, second, third = (member(bytes([n]) * 50) for n in range(3))
    # Simulate corruption: one archive has a zeroed byte range and the other is truncated.
    corrupted = first + second[:20] + bytes(9) + second[29:] + third
    for content, valid_indices in [(corrupted, (0, 2)), (first + second[:-5], (0,))]:
        with pytest.raises(ValueError, match="byte"):
            read_in_splits(content, split)
        assert read_in_splits(content, split, True) == [
            bytes([n]) * 50 for n in valid_indices
        ]


def test_round_trip_preserves_pages(spark, either_size, bystanders, tmp_path):
    large_html = random.Random(2).randbytes(1_500_000).hex()
    rows = [
        (None, "http://a/0", LONG, "response", None),
        (1, None, None, "response", None),
        (2, "http://a/2", SHORT, "response", None),
        (3, "http://a/3", SHORT, "response", None),
        *[(4, "http://a/é", LONG, "response", None)] * 2,
        (5, "http://a/ x\r\nWARC-Type: y", LONG, "revisit", 4),
        (6, "http://a/6", large_html, "response", None),
        *((page_id, "http://a/", LONG, "revisit", 4) for page_id in range(7, 40)),
    ]
    pages = spark.createDataFrame([row[:3] for row in rows], PAGE_SCHEMA)
    output_dir = f"{tmp_path}/a b"
    warc.write_archives(pages.withColumns(bystanders), output_dir)
    result = warc.extract_pages(
        warc.read_records(spark, output_dir, split_bytes=300_000)
    )
    assert values(result, "page_id", "html", "record_type", "refers_to") == [
        (page_id, html or "", *metadata) for page_id, _, html, *metadata in rows
    ]
    urls = dict(values(result, "page_id", "url"))
    assert (urls[1], urls[4], urls[5]) == (
        None,
        "http://a/é",
        "http://a/%20x%0D%0AWARC-Type:%20y",
    )
    files = list((tmp_path / "a b").glob("*.warc.gz"))
    assert sum(gzip.decompress(f.read_bytes()).count(LONG.encode()) for f in files) == 3
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, output_dir)


def test_revisit_records_match_reference_payload_dedup(spark, tmp_path):
    rng = random.Random(3)
    payloads = [None, "", SHORT, LONG, *("é" * size for size in range(48, 53))]
    rows = [
        (page_id, None, rng.choice(payloads))
        for page_id in rng.sample(range(-99, 99), 60)
    ]
    first_id_by_html, expected = {}, []
    for page_id, _, html in sorted(rows):
        html = html or ""
        original_id = (
            first_id_by_html.setdefault(html, page_id)
            if len(html.encode()) >= 100
            else page_id
        )
        metadata = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, html, *metadata))
    warc.write_archives(spark.createDataFrame(rows, PAGE_SCHEMA), str(tmp_path))
    result = warc.extract_pages(
        warc.read_records(spark, str(tmp_path), split_bytes=500)
    )
    assert values(result, "page_id", "html", "record_type", "refers_to") == expected


def test_corrupt_file_error_includes_filename(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(member(b"whole") + member(b"cut off")[:-3])
    with pytest.raises(PythonException, match="cut.warc.gz"):
        warc.read_records(spark, str(tmp_path)).collect()
    assert values(warc.read_records(spark, str(tmp_path), None, True), "payload") == [
        (b"whole",)
    ]


def test_round_trip_with_empty_input(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))
    assert values(warc.extract_pages(warc.read_records(spark, str(tmp_path)))) == []
