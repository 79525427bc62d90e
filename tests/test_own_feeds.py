"""Custom feeds that a caller adds to a load without modifying the library."""

import pytest
from pyspark.sql import functions as F

from gridlens import cli
from gridlens.plans import loads
from gridlens.sources.feed import Feed
from gridlens.storage.loading import build_feed_report, load_feeds
from gridlens.storage.store import ObservationStore
from gridlens.storage.table import Table
from tests.support import at, make_input_df, values, write_tables

# Synthetic records of (line number, time, area, kilowatts). Some are deliberately invalid.
METER_LINES = [
    (2, "2024-05-01 10:00", "KEN", "1000"),
    (1, "2024-05-01T12:00:00+02:00", "KEN", "2500"),
    (3, "2024-05-01 11:00", "KEN", "n/a"),
    (4, "yesterday", "KEN", "1"),
    (5, "2024-05-01 11:00", None, "1"),
]


def meters(spark, data_dir=None) -> Feed:
    df = spark.createDataFrame(
        METER_LINES, "line int, read_at string, area string, kw string"
    )
    mapping = {
        "timestamp": "read_at",
        "country_code": "area",
        "metric": F.lit("demand_mw"),
        "value": "try_cast(kw AS double) / 1000",
    }
    return Feed("meters", df, mapping, arrival="line")


def test_custom_feed_is_validated_stored_and_counted_like_builtin_feeds(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, area_profiles=[{"country_code": "NGA"}])
    extra_feeds = [
        meters(spark),
        Feed("silent", make_input_df(spark, "observations", [])),
    ]
    for estimate_counts, meter_counts in [((0, 72), (1, 2)), ((72, 0), (3, 0))]:
        report_df = loads.feed_load_report(
            spark, data_dir, store_dir=f"{data_dir}/store", extra_feeds=extra_feeds
        )
        assert values(
            report_df, "feed", "offered", "rejected", "duplicates", "inserted"
        ) == [
            ("eia", 0, 0, 0, 0),
            ("meters", 5, 2, *meter_counts),
            ("nerc_estimated", 72, 0, *estimate_counts),
            *((name, 0, 0, 0, 0) for name in ("owid", "rte", "silent", "worldbank")),
        ]
    store = ObservationStore(spark, f"{data_dir}/store")
    assert values(store.read().filter("source = 'meters'"), "timestamp", "value") == [
        (at("2024-05-01 10:00"), 2.5),
        (at("2024-05-01 11:00"), None),
    ]
    assert values(store.loads()[0].rejected(), "lot", "arrival_id", "reason") == [
        ("meters", 4, "missing timestamp"),
        ("meters", 5, "missing country_code"),
    ]


def test_cli_loads_feed_by_import_path(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda local_cores: spark)
    options = ["--extra-feeds", f"{__name__}:meters", "--output", f"{tmp_path}/out"]
    cli.main(["ingest_all", write_tables(tmp_path), *options])
    summary_df = Table(spark, f"{tmp_path}/out").read()
    assert values(summary_df, "country_code", "inserted_rows") == [("KEN", 2)]


def test_deduplication_keeps_row_from_earlier_feed(spark, tmp_path):
    first_feed, added_feed = (
        Feed(
            name,
            make_input_df(spark, "incoming_rows", [{"row_id": n, "value": n}]),
            arrival="row_id",
        )
        for name, n in [("first", 9), ("added", 1)]
    )
    load = load_feeds(ObservationStore(spark, str(tmp_path)), [first_feed, added_feed])
    assert values(load.inserted(), "lot", "value") == [("first", 9.0)]
    assert values(build_feed_report(load), "feed", "duplicates") == [
        ("added", 1),
        ("first", 0),
    ]


def test_invalid_feed_definitions_raise_before_loading(spark, tmp_path):
    store = ObservationStore(spark, str(tmp_path))
    df = meters(spark).rows
    for feeds, expected_error in [
        ([meters(spark), meters(spark)], "a name of its own"),
        (
            [Feed("bare", df, {"metric": "area"})],
            "bare gives no timestamp or country_code",
        ),
        ([Feed("typo", df, {"valeu": "kw"})], "typo maps to unknown columns"),
    ]:
        with pytest.raises(ValueError, match=expected_error):
            load_feeds(store, feeds)
    assert not store.exists()


def test_backfill_handles_large_country_lookup_table(spark, tmp_path):
    countries = [
        {"country_code": f"C{n}", "country_name": f"Land {n}"} for n in range(12_000)
    ]
    body = "country,year,iso_code,wind_electricity\nLand 11999,2020,ABC,1\nNowhere,2020,XYZ,1"
    data_dir = write_tables(tmp_path, countries=countries, owid_files=[{"body": body}])
    assert values(loads.download_backfill(spark, data_dir), "country_name") == [
        ("Land 11999",)
    ]
