"""Parsing of downloaded payloads. All bodies are synthetic, and some are deliberately malformed."""

import csv
import io
import json
import os
import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gridlens.plans import feeds
from gridlens.sources import (
    downloads,
    eia,
    estimates,
    feed,
    json_bodies,
    owid,
    rte,
    worldbank,
)
from gridlens.sources.csv_bodies import split_lines
from gridlens.sources.json_bodies import with_items
from gridlens.sources.tables import read_table
from gridlens.storage.loading import build_feed_report, load_feeds
from gridlens.storage.scratch import materialize
from gridlens.storage.store import ObservationStore
from gridlens.storage.table import Table
from tests.support import at, make_input_df, values, write_tables


def bodies(spark, table: str, *texts, **request_params):
    return make_input_df(
        spark, table, [request_params | {"body": text} for text in texts]
    )


def test_csv_fields_round_trip_through_standard_writer(spark):
    rng = random.Random(1)
    alphabet = 'a ,"é\\'
    rows = [
        ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in "abc"]
        for _ in range(300)
    ]
    rows.append(['"' * 20_000, "," * 20_000, "x" * 200_000])
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["a", "b", "c"], *rows])
    lines_df = split_lines(
        bodies(spark, "owid_files", buffer.getvalue()), ["a", "b", "c"], ["a"]
    )
    assert values(lines_df, "position", "a", "b", "c") == [
        (position, *(field or None for field in row))
        for position, row in enumerate(rows)
    ]


def test_csv_columns_are_resolved_by_name_per_file(spark):
    files_df = bodies(
        spark,
        "owid_files",
        "\N{BYTE ORDER MARK}country,year,iso_code,solar_electricity,coal\nKenya,2020,KEN,0,1\n",
        "access_to_electricity,iso_code,year,country\r\n"
        "90.5,OWID_WRL,2021,World\r\n,KEN,2021,Kenya",
    )
    columns = ("timestamp", "country_code", "country_name", "metric", "value", "unit")
    assert values(feed.observations(owid.build_full_feed(files_df)), *columns) == [
        (at("2020-01-01"), "KEN", "Kenya", "solar_electricity", 0.0, "TWh"),
        (at("2021-01-01"), "OWI", "World", "access_to_electricity", 90.5, "pct"),
    ]


def test_every_csv_line_and_unreadable_file_gets_a_status(spark):
    lines = [
        "country,year,iso_code,wind_electricity",
        "Kenya,2020,KEN,1",
        "France,2020,FRA,1",
        "Kenya,20x0,KEN,1",
        "Kenya,2020,,1",
        "Kenya,2020,KEN",
        '"Kenya,2020,KEN,1',
    ]
    items_df = owid.feed(
        bodies(spark, "owid_files", "\n".join(lines), None, "<html>", lines[0])
    )
    assert dict(values(items_df.groupBy("status").count())) == {
        "offered": 1,
        "skipped": 1,
        "dropped": 4,
        "unreadable": 2,
    }


def test_landing_files_round_trip_with_request_params(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(downloads, "FILES_PER_FOLDER", 2)
    texts = ["[1,\r\n2]\n", None, "é", *map(str, range(9))]
    payloads_df = bodies(
        spark, "rte_payloads", *texts, country_code=None, country_name="a/é=" * 99
    )
    landing_dir = f"{tmp_path}/raw files"
    downloads.write_landing_files(payloads_df, landing_dir, "json")
    landed_df = downloads.read_landing_files(
        spark, landing_dir, ["country_code", "country_name"]
    )
    assert values(landed_df) == values(payloads_df.dropna(subset="body"))
    assert len(list(tmp_path.glob("raw files/shard=*"))) > 1
    with pytest.raises(FileExistsError):
        downloads.write_landing_files(payloads_df, landing_dir, "json")


def test_request_params_of_unlisted_files_come_from_partition_path(spark, tmp_path):
    payloads_df = bodies(spark, "worldbank_payloads", "[]").select("payload_id", "body")
    downloads.write_landing_files(payloads_df, f"{tmp_path}/indicator=EG.X", "json")
    landed_df = downloads.read_landing_files(spark, str(tmp_path), ["indicator"])
    assert values(landed_df, "payload_id", "indicator", "body") == [(1, "EG.X", "[]")]


def test_plain_files_are_ordered_by_modification_time(spark, tmp_path, caplog):
    for name, year, mtime in [("a.csv", 2021, 2000), ("b.csv", 2020, 1000)]:
        (tmp_path / name).write_text(f"year,country\n{year},Kenya\nshort\n")
        os.utime(tmp_path / name, (mtime, mtime))
    with caplog.at_level("INFO", "gridlens"):
        result_df = feeds.owid_csv_scan(spark, "unused", csv_dir=str(tmp_path))
    assert [year for _, year in values(result_df, "payload_id", "year")] == [2020, 2021]
    assert "'lines': 2" in caplog.text


def test_missing_csv_directory_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        feeds.owid_csv_scan(spark, "unused", csv_dir=str(tmp_path / "missing"))


def test_malformed_indicator_item_does_not_affect_other_items(spark):
    kenya = {"countryiso3code": "KEN", "country": {"value": "Kénya"}, "date": "2021"}
    items = [
        kenya | {"value": None},
        "junk",
        kenya | {"value": 76.5},
        {"date": 2000, "value": "0"},
    ]
    texts = [
        json.dumps([{"page": 1}, items]),
        '[{"message": []}]',
        '[{"page": 0}, null]',
    ]
    flattened_df = worldbank.flatten(bodies(spark, "worldbank_payloads", *texts))
    assert values(
        flattened_df, "position", "country_code", "country_name", "year", "value"
    ) == [
        (2, "KEN", "Kénya", 2021, 76.5),
        (3, None, None, 2000, 0.0),
    ]


def test_demand_readings_convert_to_utc_and_keep_invalid_values_as_null(spark):
    readings = [
        {"start_date": "2024-01-01T00:00:00+01:00", "value": 55000},
        {"value": 1},
        {"start_date": "2024-07-01T00:30:00+02:00", "value": "n/a"},
    ]
    body = json.dumps({"consumption": [{}, {"values": readings}]})
    payloads_df = bodies(spark, "rte_payloads", body)
    assert values(rte.flatten(payloads_df)) == [
        (1, 1, 0, at("2023-12-31 23:00"), 55000.0, "D"),
        (1, 1, 2, at("2024-06-30 22:30"), None, "D"),
    ]


def test_crude_prices_keep_zeros_and_default_missing_product(spark):
    items = [
        {"period": "2023-12", "value": "70"},
        {"period": "2024-01", "product": "EPCWTI", "value": ""},
        {"period": "2024-02", "product": "EPCWTI", "value": 0},
        {"period": "2024-03-15", "product": "EPCBRENT", "value": "85.4"},
        {"period": "2024-04", "product": "OTHER", "value": 1},
    ]
    payloads_df = bodies(
        spark, "eia_payloads", json.dumps({"response": {"data": items}})
    )
    assert values(
        feed.observations(eia.feed(payloads_df)), "timestamp", "metric", "value"
    ) == [
        (at("2023-12-01"), "oil_price_crude", 70.0),
        (at("2024-02-01"), "oil_price_epcwti", 0.0),
        (at("2024-03-15"), "oil_price_epcbrent", 85.4),
    ]


def test_estimates_apply_seasonality_and_annual_growth(spark):
    profiles = [
        {"country_code": "NGA"},
        {"country_code": "KEN", "needs_estimate": False},
    ]
    estimates_df = estimates.feed(make_input_df(spark, "area_profiles", profiles))
    value_by_month = dict(values(estimates_df, "timestamp", "value"))
    assert len(value_by_month) == 72
    assert (value_by_month[at("2018-01-01")], value_by_month[at("2020-06-01")]) == (
        3600.0,
        4360.0,
    )


def test_failed_downloads_are_quarantined_with_their_body(spark, tmp_path):
    texts = [None, " ", '{"consumption": [', "{} {}", '{"error": "quota"}']
    data_dir = write_tables(tmp_path, rte_payloads=[{"body": text} for text in texts])
    audit_dir = str(tmp_path / "audit")
    feeds.payload_audit(spark, data_dir, audit_dir=audit_dir)
    quarantine_df = Table(spark, audit_dir).read().filter("outcome = 'quarantine'")
    assert values(quarantine_df, "payload_id", "status", "failed_body") == [
        (1, "missing", None),
        (2, "missing", " "),
        (3, "malformed", texts[2]),
        (4, "malformed", texts[3]),
    ]


def test_duplicate_json_keys_keep_last_value_in_any_session(spark, tmp_path):
    kenya = '"countryiso3code": "KEN", "date": "2021"'
    reading = '{"start_date": "2024-01-01T00:00:00Z", "value": 1, "value": 2}'
    texts = {
        "worldbank": f'[{{"page": 1, "page": 1}}, [{{{kenya}, "value": 1, "value": 2}}]]',
        "rte": f'{{"consumption": [{{"type": "D-1", "type": "D", "values": [{reading}]}}]}}',
        "eia": '{"response": {"total": 1, "total": 1, "data": [{"value": 1, "value": 2}]}}',
    }
    tables = {f"{name}_payloads": [{"body": text}] for name, text in texts.items()}
    data_dir = write_tables(tmp_path, **tables)
    for job in (feeds.worldbank_flatten, feeds.rte_flatten, feeds.eia_flatten):
        assert values(job(spark.newSession(), data_dir), "value") == [(2.0,)]
    assert (
        values(feeds.payload_audit(spark.newSession(), data_dir), "status")
        == [("ok",)] * 3
    )


def test_reading_json_leaves_session_conf_unchanged(spark, awkward_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert feeds.rte_flatten(session, awkward_dir).count() > 0
    assert session.conf.getAll == original_conf


def test_body_must_be_exactly_one_json_value(spark, either_size):
    valid = ["null", " [1]\n", '"]"']
    malformed = [
        "",
        "[1",
        "[1]]",
        "[1],2",
        "[1] x",
        "{}]  ",
        "['a']",
        "[NaN]",
        '"\t"',
        "[01]",
    ]
    parsed_df = with_items(
        bodies(spark, "eia_payloads", *valid, *malformed), "$", "int"
    )
    readable_by_body = dict(values(parsed_df, "body", "readable"))
    assert readable_by_body == {text: text in valid for text in valid + malformed}
    assert values(parsed_df.dropna(subset="items"), "items") == [([1],)]


@pytest.mark.parametrize("source", [worldbank, rte, eia])
def test_streaming_parser_matches_tree_parser(spark, awkward_dir, monkeypatch, source):
    payloads_df = read_table(spark, awkward_dir, f"{source.SOURCE}_payloads")
    tree_result = values(source.parse(payloads_df), "payload_id", "readable", "items")
    monkeypatch.setattr(json_bodies, "LARGE_BODY_BYTES", 0)
    assert (
        values(source.parse(payloads_df), "payload_id", "readable", "items")
        == tree_result
    )


def test_body_exceeding_variant_size_limit_is_fully_loaded(spark, tmp_path):
    n_readings, padding = 30_000, "x" * 4500
    start = F.date_format(
        F.timestamp_seconds(1800 * F.col("id")), "yyyy-MM-dd'T'HH:mm:ssXXX"
    )
    reading_template = f'{{"start_date": "%s", "value": %d, "note": "{padding}"}}'
    readings = F.array_join(
        F.collect_list(F.format_string(reading_template, start, "id")), ","
    )
    body = F.concat(
        F.lit('{"consumption": [7, {"values": ["junk",'), readings, F.lit("]}]}")
    )
    request_params = (
        bodies(spark, "rte_payloads", None, country_code=None)
        .drop("body")
        .first()
        .asDict()
    )
    payloads_df = materialize(
        spark.range(n_readings)
        .select(
            body.alias("body"),
            *(F.lit(value).alias(name) for name, value in request_params.items()),
        )
        .to(bodies(spark, "rte_payloads").schema)
    )
    assert values(payloads_df.select(F.try_parse_json("body").isNull())) == [(True,)]

    store = ObservationStore(spark, str(tmp_path))
    report_df = build_feed_report(
        load_feeds(store, [rte.feed(payloads_df, start="1970-01-01")])
    )
    assert values(report_df, "unreadable", "dropped", "inserted") == [
        (0, 1, n_readings)
    ]
    assert (
        store.read()
        .filter(F.unix_seconds("timestamp") != 1800 * F.col("value"))
        .isEmpty()
    )
