"""Persisted tables, scratch space and the observation store."""

import math
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from gridlens.operators.offers import to_candidates, conform, count_rejections
from gridlens.storage import layout
from gridlens.storage import store as store_module
from gridlens.storage.files import StoragePath
from gridlens.storage.scratch import materialize, scratch_scope, get_shared_dir
from gridlens.storage.store import ObservationStore
from gridlens.storage.table import Table, UpsertTable, publish
from tests.support import at, make_input_df, values, write_tables


@pytest.fixture
def store(spark, tmp_path):
    """Return a store seeded with one row from the year 2000."""
    data_dir = write_tables(
        tmp_path, observations=[{"id": 70, "timestamp": at("2000-01-01")}]
    )
    return ObservationStore(
        spark, str(tmp_path / "store"), f"{data_dir}/observations.parquet"
    )


def test_directory_listing_handles_special_characters(spark, tmp_path):
    directory = tmp_path / "a, {b} é%"
    assert StoragePath(spark, str(directory)).children() == []
    directory.mkdir()
    assert StoragePath(spark, str(directory)).children() == []
    names = ["_x", "y,z}", "é 1"]
    for name in names:
        (directory / name).touch()
    assert StoragePath(spark, f"file://{directory}/").children() == names


def test_failed_write_leaves_published_table_unchanged(spark, tmp_path):
    publish(spark.range(3), str(tmp_path))
    failing_df = spark.range(8).filter(
        F.assert_true(F.col("id") < 7, "stopped halfway").isNull()
    )
    with pytest.raises(Exception, match="stopped halfway"):
        publish(failing_df, str(tmp_path))
    assert values(Table(spark, str(tmp_path)).read()) == [(0,), (1,), (2,)]
    assert values(publish(spark.range(1), str(tmp_path))) == [(0,)]


def test_upserts_stay_idempotent_after_compaction(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = UpsertTable(
        spark, str(tmp_path), "id bigint, n bigint", sum_by_id, max_commits=3
    )
    for label in "abbcad":
        table.upsert(spark.range(2).withColumn("n", F.col("id") + 1), label)
    assert values(table.current()) == [(0, 4), (1, 8)]
    assert (
        len(table.commits())
        == len(StoragePath(spark, f"{tmp_path}/_commits").children())
        == 2
    )


def test_concurrent_writer_is_rejected(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    stale_commit = table.begin()
    table.append(spark.range(1), "other")
    with pytest.raises(RuntimeError, match="Another writer"):
        table.publish(stale_commit)


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        file = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_result_outlives_scope_of_intermediate_tables(spark):
    with scratch_scope():
        with scratch_scope():
            intermediate_df = materialize(spark.range(1))
            result_df = materialize(intermediate_df, outlive_scope=True)
        files = [
            Path(urlparse(df.inputFiles()[0]).path)
            for df in (intermediate_df, result_df)
        ]
        assert [file.exists() for file in files] == [False, True]
    assert not files[1].exists()


def test_shared_dir_must_be_configured_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_conform_enforces_schema_and_is_idempotent(spark):
    df = spark.createDataFrame(
        [
            ("2020-01-01T00:00:00Z", "", "m", "NaN", "x"),
            ("never", "KEN", None, "1", "x"),
        ],
        "timestamp string, country_code string, metric string, value string, note string",
    )
    expected = [(at("2020-01-01"), "", None, None, "m", None, None, None, "ok")]
    assert values(conform(df)) == values(conform(conform(df))) == expected
    assert values(count_rejections(df)) == [(1, 1, 0, 1)]


@pytest.mark.parametrize("kind", ["string", "date", "timestamp_ntz"])
def test_naive_timestamps_are_treated_as_utc(spark, kind):
    timestamp = F.lit("2020-03-01").cast(kind)
    df = make_input_df(spark, "observations", [{}]).withColumn("timestamp", timestamp)
    assert values(conform(df), "timestamp") == [(at("2020-03-01"),)]


def test_insert_keeps_first_row_per_key_and_counts_every_row(spark, store):
    rows = [
        {"row_id": 2, "value": 2.0, "source": None},
        {"row_id": 1, "value": math.nan, "source": None},
        {"row_id": 3, "value": 3.0, "source": "manual"},
        {"row_id": 4, "value": 4.0, "timestamp": at("2000-01-01")},
        {"row_id": 5, "metric": None, "timestamp": None},
    ]
    incoming_df = make_input_df(spark, "incoming_rows", rows)
    assert values(store.insert(incoming_df, arrival="row_id")) == [(5, 1, 2, 2)]
    assert values(store.insert(incoming_df, arrival="row_id")) == [(5, 1, 4, 0)]
    stored_rows = values(store.read(), "source", "value")
    assert stored_rows == [(None, None), ("manual", 3.0), ("worldbank", None)]
    assert values(store.loads()[0].rejected(), "arrival_id", "reason") == [
        (5, "missing timestamp, metric")
    ]


def test_new_rows_get_load_timestamp_and_increasing_ids(spark, store):
    for year in (2001, 2001, 2002):
        candidates_df = to_candidates(
            make_input_df(spark, "incoming_rows", [{"timestamp": at(f"{year}-01-01")}])
        )
        store.append(candidates_df, loaded_at=at(f"{year + 30}-01-01"))
    rows = values(store.read(), "id", "timestamp", "created_at")
    assert len({row[0] for row in rows}) == 3
    years = [(timestamp.year, created_at.year) for _, timestamp, created_at in rows]
    assert years == [(2000, 2024), (2001, 2031), (2002, 2032)]


def test_load_is_not_visible_until_published(spark, store):
    load = store.prepare(to_candidates(make_input_df(spark, "incoming_rows", [{}])))
    assert (load.inserted().count(), store.read().count()) == (1, 1)
    load.publish()
    assert store.read().count() == 2


def test_reopening_and_compacting_store_preserve_rows(spark, store, tmp_path):
    store.insert(make_input_df(spark, "incoming_rows", [{}]))
    original_rows = values(store.read())
    reopened = ObservationStore(spark, str(tmp_path / "store"))
    assert values(reopened.read()) == original_rows
    reopened.compact()
    assert values(reopened.read()) == original_rows
    assert reopened.appended().count() == 1
    assert values(
        reopened.insert(make_input_df(spark, "incoming_rows", [{}])), "inserted"
    ) == [(0,)]


def make_demand_df(spark, *timestamps: str):
    rows = [
        {"timestamp": at(timestamp), "metric": "demand_mw"} for timestamp in timestamps
    ]
    return make_input_df(spark, "incoming_rows", rows)


@pytest.mark.parametrize("is_partitioned", [True, False])
def test_batch_with_late_arriving_row_reads_only_matching_partitions(
    spark, store, monkeypatch, is_partitioned
):
    if is_partitioned:
        monkeypatch.setattr(store_module, "MIN_ROWS_TO_PARTITION", 5)
        monkeypatch.setattr(layout, "ROWS_PER_FOLDER", 1)
    store.insert(
        make_demand_df(spark, *(f"{year}-03-05 06:30" for year in range(2010, 2025)))
    )
    store.compact()
    batch_df = make_demand_df(spark, "2010-03-05 06:30", "2024-03-05 07:00")
    pruned_df = store.read_near(to_candidates(batch_df))
    assert values(pruned_df, "timestamp") == [
        (at("2010-03-05 06:30"),),
        (at("2024-03-05 06:30"),),
    ]
    file_counts = (len(pruned_df.inputFiles()), len(store.read().inputFiles()))
    assert file_counts == ((2, 16) if is_partitioned else (1, 1))
    assert values(store.insert(batch_df), "duplicates", "inserted") == [(1, 1)]


def test_small_loads_are_compacted_without_rewriting_large_load(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "COMMITS_PER_MERGE", 3)
    large_load = store.append(
        to_candidates(make_demand_df(spark, *(f"{y}-01-01" for y in range(1900, 1960))))
    )
    for day in range(10, 22):
        store.append(
            to_candidates(make_demand_df(spark, f"2024-07-{day}")), label=f"day-{day}"
        )
        assert len(store.table.commits()) <= 5 and len(store.read().inputFiles()) <= 6
    assert store.table.commits()[0] == large_load.commit
    assert store.read().select("id").distinct().count() == store.read().count() == 73
    assert len(store.loads()) == 13
    retried_load = store.append(
        to_candidates(make_demand_df(spark, "2030-01-01")), label="day-10"
    )
    assert values(retried_load.inserted(), "timestamp") == [(at("2024-07-10"),)]
