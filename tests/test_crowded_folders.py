"""Test distributed file listing and reading. Files are synthetic, some deliberately malformed."""

import gzip
import zlib

import pytest

from gridlens.plans import feeds
from gridlens.sources import crowded_folders, csv_files, downloads, owid
from tests.support import assert_matches_reference_sql, values


@pytest.fixture
def crowded(monkeypatch):
    """Force distributed listing for every directory that contains a file."""
    monkeypatch.setattr(crowded_folders, "MAX_FILES_ON_DRIVER", 0)


def test_distributed_listing_matches_spark_reader(spark, tmp_path, monkeypatch):
    contents = {
        "payload_id=1.json": "\N{BYTE ORDER MARK}é\r\n".encode(),
        "payload_id=-2.json.gz": gzip.compress(b"[2]"),
        "payload_id=3.json": b"",
        "no id.json": b"\xff[4]",
        "_SUCCESS": b"hidden",
        ".draft": b"hidden",
        "payload_id=5.json._COPYING_": b"hidden",
    }
    for partition in (
        "indicator=EG.X",
        "indicator=a%2Fb+c d",
        f"indicator={downloads.NULL_LEVEL}",
    ):
        (shard_dir := tmp_path / partition / "shard=0").mkdir(parents=True)
        for name, content in contents.items():
            (shard_dir / name).write_bytes(content)

    def read_downloads() -> tuple[list, bool]:
        landing_df = downloads.read_landing_files(spark, str(tmp_path), ["indicator"])
        df = landing_df.selectExpr(
            "payload_id", "fetched_at", "nvl(indicator, '-')", "hex(body)"
        )
        return sorted(df.collect()), any(
            "shard=0" in file for file in landing_df.inputFiles()
        )

    expected, is_listed_on_driver = read_downloads()
    assert len(expected) == 9 and is_listed_on_driver
    monkeypatch.setattr(crowded_folders, "MAX_FILES_ON_DRIVER", 8)
    monkeypatch.setattr(crowded_folders, "BYTES_PER_BATCH", 4)
    assert read_downloads() == (expected, False)
    assert downloads.list_landing_files(spark, str(tmp_path)).count() == 9


def test_csv_scan_with_distributed_listing_matches_reference_sql(
    spark, awkward_dir, crowded
):
    result = feeds.owid_csv_scan(spark, awkward_dir)
    assert_matches_reference_sql(result, feeds.owid_csv_scan, awkward_dir)


def test_only_large_files_are_listed_on_driver(spark, tmp_path, crowded, monkeypatch):
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 30)
    (tmp_path / "small.csv").write_text("country,year\nPeru,1999")
    (tmp_path / "large [1].csv").write_text("year,country\n2000,Kenya\n2001,Kenya")
    lines = owid.read_lines(spark, str(tmp_path))
    assert values(lines, "country", "year") == [
        ("Kenya", 2000),
        ("Kenya", 2001),
        ("Peru", 1999),
    ]
    assert sum(file.endswith(".csv") for file in lines.inputFiles()) == 1


def test_reads_files_compressed_with_hadoop_only_codec(spark, tmp_path, crowded):
    (tmp_path / "payload_id=1.json.deflate").write_bytes(zlib.compress(b"[1]"))
    assert values(downloads.read_landing_files(spark, str(tmp_path)), "body") == [
        ("[1]",)
    ]
