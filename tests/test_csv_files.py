"""Tests for reading large CSV files. All files are synthetic; some lines are deliberately malformed."""

import gzip

import pytest
from pyspark.sql import functions as F

from gridlens.plans import feeds, loads
from gridlens.session import session_settings
from gridlens.sources import csv_files, owid
from tests.support import assert_matches_reference_sql, values

HEADER = "year,wind_electricity,iso_code,country"


@pytest.fixture
def small_splits(spark, monkeypatch):
    """Treat files over 30 bytes as large and read them in 700-byte splits."""
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 30)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        yield


def get_bytes_read(spark) -> int:
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(entry.getBytesRead() for entry in statistics)


def test_split_files_with_different_headers_match_reference_sql(
    spark, awkward_dir, small_splits
):
    result_df = feeds.owid_csv_scan(spark, awkward_dir)
    assert_matches_reference_sql(result_df, feeds.owid_csv_scan, awkward_dir)


def test_large_file_is_scanned_once_in_parallel(spark, tmp_path, caplog):
    lines = [f"2020,{i},KEN,Kenya,{'x' * 1000}" for i in range(20_000)]
    csv_path = tmp_path / "large one.csv"
    csv_path.write_text("\n".join([f"{HEADER},note", *lines, "short"]))
    assert csv_path.stat().st_size > csv_files.LARGE_FILE_BYTES
    partition_ids_df = owid.read_lines(spark, str(tmp_path)).select(
        F.spark_partition_id()
    )
    assert partition_ids_df.distinct().count() >= 4

    bytes_before = get_bytes_read(spark)
    with caplog.at_level("INFO", "gridlens"):
        result_df = feeds.owid_csv_scan(spark, "unused", csv_dir=str(tmp_path))
    assert values(result_df, "wind_electricity") == [(i,) for i in range(20_000)]
    assert 1 <= (get_bytes_read(spark) - bytes_before) / csv_path.stat().st_size < 1.2
    assert "'lines': 1, 'files': 0" in caplog.text


def test_only_first_non_blank_line_is_treated_as_header(spark, tmp_path, small_splits):
    text = f'\N{BYTE ORDER MARK}\r\n\n{HEADER}\r\n2020,1,,"Côte, ""A"""\r\n\r\n{HEADER}\n#,2,, B\r'
    (tmp_path / "payload_id=1.csv").write_bytes(text.encode())
    (tmp_path / "payload_id=2.csv.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "payload_id=3.csv").write_text("<html>\n" * 300)
    (tmp_path / "payload_id=4.csv").write_text("country,year\nPeru,1999")
    lines_df = owid.read_lines(spark, str(tmp_path))
    expected_rows = [
        (" B", None, 2.0),
        ('Côte, "A"', 2020, 1.0),
        ("country", None, None),
    ]
    assert values(
        lines_df, "payload_id", "readable", "country", "year", "wind_electricity"
    ) == [
        *((payload_id, True, *row) for payload_id in (1, 2) for row in expected_rows),
        (3, False, None, None, None),
        (4, True, "Peru", 1999, None),
    ]


def test_deduplication_keeps_first_line_per_key_across_splits(
    spark, tmp_path, small_splits
):
    lines = [f"{2000 + i // 70},{1000 - i},KEN,Kenya" for i in range(350)]
    (tmp_path / "owid").mkdir()
    (tmp_path / "owid" / "all.csv").write_text("\n".join([HEADER, *lines]))
    inserted_df = loads.owid_ingest(spark, str(tmp_path), downloads_dir=str(tmp_path))
    assert values(inserted_df, "value") == [
        (720.0,),
        (790.0,),
        (860.0,),
        (930.0,),
        (1000.0,),
    ]
