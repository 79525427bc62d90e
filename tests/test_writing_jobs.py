"""Tests for the persisted output, failure recovery and idempotency of batch jobs."""

import json
from pathlib import Path

from gridlens.plans import countries, loads, store, telemetry
from gridlens.schema import KEY
from gridlens.storage.loading import build_feed_report
from gridlens.storage.store import ObservationStore
from gridlens.storage.table import Table
from tests.support import (
    make_arrow_table,
    assert_matches_reference_sql,
    at,
    records,
    values,
    write_tables,
)


def test_full_load_after_partial_load_is_idempotent(spark, awkward_dir, tmp_path):
    paths = {
        "store_dir": str(tmp_path / "store"),
        "report_dir": str(tmp_path / "report"),
    }
    loads.owid_ingest(spark, awkward_dir, store_dir=paths["store_dir"])
    for _ in range(2):
        loads.ingest_and_report(spark, awkward_dir, **paths)
        report_df = Table(spark, paths["report_dir"]).read()
        assert_matches_reference_sql(report_df, loads.ingest_and_report, awkward_dir)

    _, full_report, rerun_report = (
        {row["feed"]: row for row in records(build_feed_report(load))}
        for load in ObservationStore(spark, paths["store_dir"]).loads()
    )
    assert set(full_report) == {"owid", "worldbank", "nerc_estimated", "rte", "eia"}
    for feed, row in full_report.items():
        assert row["offered"] == row["rejected"] + row["duplicates"] + row["inserted"]
        assert (row["inserted"] > 0) == (feed != "owid")
        assert (row["unreadable"] > 0 and row["dropped"] > 0) == (
            feed != "nerc_estimated"
        )
        assert (rerun_report[feed]["offered"], rerun_report[feed]["inserted"]) == (
            row["offered"],
            0,
        )


def test_initial_load_creates_store_for_downstream_jobs(spark, tmp_path):
    tables = {"area_profiles": [{"country_code": "NGA"}]}
    for name in ("owid_files", "worldbank_payloads", "eia_payloads", "area_profiles"):
        df = spark.createDataFrame(make_arrow_table(name, tables.get(name, [])))
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    summary_df = loads.ingest_all(spark, str(tmp_path), store_dir=f"{tmp_path}/store")
    assert values(summary_df, "country_code", "total_rows", "inserted_rows") == [
        ("NGA", 72, 72)
    ]
    assert values(store.rows_by_country(spark, str(tmp_path))) == [("NGA", 72)]


def test_preview_and_load_use_same_store(spark, tmp_path):
    data_dir = write_tables(tmp_path, incoming_rows=[{}])
    loads.append_dedup(spark, data_dir, store_dir=f"{data_dir}/store")
    write_tables(tmp_path, incoming_rows=[{}, {"country_code": "NGA"}])
    assert values(loads.new_rows(spark, data_dir), "country_code") == [("NGA",)]
    assert values(loads.append_dedup(spark, data_dir), "duplicates", "inserted") == [
        (1, 1)
    ]
    assert values(loads.new_rows(spark, data_dir)) == []


def test_load_report_counts_every_payload_and_record(spark, tmp_path):
    # Synthetic data with deliberately malformed records.
    csv_lines = [
        "country,year,iso_code,wind_electricity,solar_electricity,gdp",
        "Kenya,2020,KEN,1,n/a,5",
        "Kenya,2020,KEN,2,3,5",
        "France,2020,FRA,1,,5",
        "Kenya,2020,KEN",
    ]
    country_years = [
        ("KEN", "2020"),
        ("KEN", "2021"),
        ("KEN", "1980"),
        ("FRA", "2020"),
        ("", "2020"),
    ]
    items = [
        {"countryiso3code": code, "date": year, "value": 1}
        for code, year in country_years
    ]
    data_dir = write_tables(
        tmp_path,
        observations=[{}],
        owid_files=[
            {"body": text}
            for text in ["\n".join(csv_lines), "year,iso_code\n2020,KEN", None]
        ],
        worldbank_payloads=[{"body": json.dumps([{}, items])}, {"body": "[{}, []]"}],
        eia_payloads=[{"body": "<html>"}],
    )
    for owid_counts, worldbank_counts in [((1, 2), (1, 1)), ((3, 0), (2, 0))]:
        assert values(
            loads.feed_load_report(spark, data_dir, store_dir=f"{tmp_path}/out")
        ) == [
            ("eia", 1, 1, 0, 0, 0, 0, 0, 0),
            ("nerc_estimated", 0, 0, 0, 0, 0, 0, 0, 0),
            ("owid", 3, 2, 8, 4, 1, 3, *owid_counts),
            ("rte", 0, 0, 0, 0, 0, 0, 0, 0),
            ("worldbank", 2, 0, 5, 1, 2, 2, *worldbank_counts),
        ]


def test_backfill_requires_only_raw_files_and_applies_filters(spark, tmp_path):
    items = [
        {"countryiso3code": "FRA", "date": year, "value": 9}
        for year in ("1984", "1985")
    ]
    # Synthetic data; the second file is not valid UTF-8.
    files = {
        "owid/a.csv": b"country,year,iso_code,wind_electricity\nPeru,2020,PER,1\nKenya,2020,KEN,1",
        "owid/b.csv": b"\xff\xfe\x00",
        "worldbank/indicator=EG.ELC.ACCS.ZS/c.json": json.dumps([{}, items]).encode(),
    }
    for name, content in files.items():
        (tmp_path / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / name).write_bytes(content)
    country_rows = [
        {"country_code": "FRA", "country_name": "France", "region": "europe"}
    ]
    spark.createDataFrame(make_arrow_table("countries", country_rows)).write.parquet(
        f"{tmp_path}/countries.parquet"
    )
    paths = {"downloads_dir": f"{tmp_path}/raw", "store_dir": f"{tmp_path}/out"}
    filters = {"countries": ["Peru"], "years": (1985, 1990)}
    first_run_df, rerun_df = (
        loads.download_backfill(spark, str(tmp_path), **filters, **paths) for _ in "12"
    )
    assert values(first_run_df, "timestamp", "country_code", "region") == [
        (at("1985-01-01"), "FRA", "europe"),
        (at("2020-01-01"), "PER", "africa"),
    ]
    assert values(rerun_df) == []


def test_resumed_load_preserves_completed_commits(spark, awkward_dir, tmp_path):
    summary_df = loads.append_resume(
        spark, awkward_dir, store_dir=str(tmp_path), commits=4, stop_in=4
    )
    assert_matches_reference_sql(summary_df, loads.append_resume, awkward_dir)
    written_versions = sorted(
        int(folder.name.split("-")[0]) for folder in tmp_path.glob("0*")
    )
    assert written_versions == [1, 2, 3, 4, 4]


def test_revision_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    table = Table(spark, str(tmp_path))
    assert loads.revision_upsert(spark, awkward_dir, table_dir=table.path).count() > 0
    merged_df = table.read().select(*KEY, "value")
    stored_keys_df = spark.read.parquet(f"{awkward_dir}/observations.parquet").select(
        *KEY
    )
    assert (
        merged_df.count()
        == merged_df.select(*KEY).union(stored_keys_df).distinct().count()
    )

    assert loads.revision_upsert(spark, awkward_dir, table_dir=table.path).count() == 0
    rerun_df = table.read().select(*KEY, "value")
    assert (
        rerun_df.count() == merged_df.count()
        and rerun_df.exceptAll(merged_df).isEmpty()
    )


def test_subsequent_upsert_updates_target_and_preserves_unmatched_rows(spark, tmp_path):
    stored_rows = [{"value": 1.0}, {"country_code": "NGA", "value": 2.0}]
    table = Table(spark, f"{tmp_path}/current")
    for incoming_rows, expected in [
        ([{"value": 3.0}, {"value": None}], [("update", 1.0, 3.0)]),
        ([{"value": 5.0}, {"value": 4.0}], [("update", 3.0, 4.0)]),
    ]:
        data_dir = write_tables(
            tmp_path, observations=stored_rows, incoming_rows=incoming_rows
        )
        changes_df = loads.revision_upsert(spark, data_dir, table_dir=table.path)
        assert values(changes_df, "action", "old_value", "value") == expected
    assert values(table.read(), "country_code", "value") == [("KEN", 4.0), ("NGA", 2.0)]


def test_export_overwrites_previous_output_and_skips_empty_charts(
    spark, awkward_dir, tmp_path
):
    export = Table(spark, str(tmp_path / "export"))

    def get_chart_partitions() -> set[str]:
        return {
            folder.name
            for folder in Path(export.folder(export.commits()[-1])).glob("chart=*")
        }

    countries.dashboard_export(spark, awkward_dir, export_dir=export.path)
    assert get_chart_partitions() == {
        "chart=access",
        "chart=mix",
        "chart=per_capita",
        "chart=generation",
    }
    access_only_dir = write_tables(tmp_path / "data", observations=[{"value": 40.0}])
    countries.dashboard_export(spark, access_only_dir, export_dir=export.path)
    assert get_chart_partitions() == {"chart=access"}
    assert values(export.read(), "position", "value", "other_value") == [
        (1, 40.0, 60.0)
    ]


def test_validation_writes_clean_and_quarantined_rows(spark, tmp_path):
    readings = [
        {},
        {"temperature": -5.0},
        {"grid_id": 9},
        {"grid_id": 2, "load_mw": None, "generation_mw": -1.0},
        {"grid_id": 3, "generation_mw": -1.0},
        {"grid_id": 4, "outage_24h": 2},
    ]
    data_dir = write_tables(tmp_path, grid_telemetry=readings, grids=[{}] * 4)
    telemetry.telemetry_validate(spark, data_dir, tables_dir=f"{tmp_path}/out")
    assert values(
        Table(spark, f"{tmp_path}/out").read(), "row_id", "status", "outcome"
    ) == [
        (1, "superseded", "quarantine"),
        (2, "ok", "clean"),
        (3, "unknown_grid", "quarantine"),
        (4, "incomplete", "quarantine"),
        (5, "negative", "quarantine"),
        (6, "unlabelled", "quarantine"),
    ]
