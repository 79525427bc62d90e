"""A partitioned store returns the same rows as an unpartitioned one while pruning partitions."""

import json
import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gridlens.operators.selection import ObservationRequest
from gridlens.plans import countries, loads
from gridlens.plans import store as jobs
from gridlens.sources.tables import read_table
from gridlens.storage import layout
from gridlens.storage.store import ObservationStore
from tests.support import (
    assert_matches_reference_sql,
    at,
    make_input_df,
    get_query_plan,
    values,
    write_tables,
)

HALF_DAYS = [at("2024-03-01") + timedelta(hours=12 * n) for n in range(16)]
STORED_ROWS = [
    *({"metric": "demand_mw", "timestamp": timestamp} for timestamp in HALF_DAYS),
    *(
        {"metric": "demand_mw", "timestamp": at(day)}
        for day in ("2024-04-09", "2023-01-01")
    ),
    *(
        {"metric": "access_pct", "timestamp": at(f"{year}-01-01")}
        for year in range(1998, 2014)
    ),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    """Return a data directory whose store has at most ten rows per partition."""
    base_dir = write_tables(
        tmp_path_factory.mktemp("partitioned"), observations=STORED_ROWS
    )
    jobs.store_partition(
        spark, base_dir, store_dir=f"{base_dir}/store", rows_per_folder=10
    )
    return base_dir


def get_listed_partitions(df) -> set[str]:
    """Return the metric and period of each partition in the DataFrame's input files."""
    matches = (re.search(r"metric=(.*)/period=(.*)/", file) for file in df.inputFiles())
    return {" ".join(match.groups()) for match in matches if match}


def test_partitions_use_coarsest_period_within_row_limit(spark, data_dir):
    partitions_df = ObservationStore(spark, f"{data_dir}/store").folders()
    assert values(partitions_df, "metric", "period", "n_rows") == [
        ("access_pct", "19", 2),
        ("access_pct", "200", 10),
        ("access_pct", "201", 4),
        ("demand_mw", "2023", 1),
        *(("demand_mw", f"2024-03-0{day}", 2) for day in range(1, 9)),
        ("demand_mw", "2024-04", 1),
    ]


def test_request_prunes_partitions_by_metric_and_time_range(spark, data_dir):
    bounds = {"start": "2024-03-08T23:00+11:00", "end": "2024-04-09"}
    result_df = jobs.observation_query(spark, data_dir, metrics=["demand_mw"], **bounds)
    assert values(result_df, "timestamp") == [
        (at("2024-03-08 12:00"),),
        (at("2024-04-09"),),
    ]
    assert get_listed_partitions(result_df) == {
        "demand_mw 2024-03-08",
        "demand_mw 2024-04",
    }
    assert len(result_df.inputFiles()) == 2
    partition_filters = re.search(
        r"PartitionFilters: .*", get_query_plan(result_df)
    ).group()
    assert "= demand_mw" in partition_filters and "<= 2024-04-09" in partition_filters


@pytest.mark.parametrize(
    ("request_", "folders"),
    [
        (ObservationRequest(end="1999-12-31"), {"access_pct 19"}),
        (
            ObservationRequest(start="2009-12-31", end="2010-01-01"),
            {"access_pct 200", "access_pct 201"},
        ),
        (
            ObservationRequest(metrics=["demand_mw"], end="2024-02-29 23:59"),
            {"demand_mw 2023"},
        ),
        (ObservationRequest(metrics=["access_pct"], start="2020-01-01"), set()),
        (ObservationRequest(metrics=["unknown"]), set()),
    ],
)
def test_partition_pruning_at_period_boundaries(spark, data_dir, request_, folders):
    actual_df = ObservationStore(spark, f"{data_dir}/store").read(request_)
    expected_df = read_table(spark, data_dir, "observations").filter(
        request_.condition()
    )
    assert (values(actual_df), get_listed_partitions(actual_df)) == (
        values(expected_df),
        folders,
    )


def test_job_prunes_partitions_by_metric_without_request(spark, data_dir):
    plan = get_query_plan(countries.access_gap(spark, data_dir))
    assert re.search(r"PartitionFilters: .*= access_pct", plan)


def test_load_preview_reads_only_partitions_of_incoming_rows(spark, tmp_path):
    candidates = [("demand_mw", "2024-03-02"), ("demand_mw", "2024-03-02 01:00")]
    candidates += [
        ("access_pct", "1998-01-01"),
        ("access_pct", "2024-03-05"),
        (None, "2024-03-06"),
    ]
    batch = [
        {"metric": metric, "timestamp": at(timestamp)}
        for metric, timestamp in candidates
    ]
    base_dir = write_tables(tmp_path, observations=STORED_ROWS, incoming_rows=batch)
    unpruned_rows = values(loads.new_rows(spark, base_dir))
    jobs.store_partition(
        spark, base_dir, store_dir=f"{base_dir}/store", rows_per_folder=10
    )
    # Corrupt the files in partitions that should be pruned, so reading one fails the preview.
    for file in tmp_path.glob("store/*/rows/*/*/*.parquet"):
        if file.parent.name not in ("period=2024-03-02", "period=19"):
            file.write_bytes(b"unreadable")
    assert values(loads.new_rows(spark, base_dir)) == unpruned_rows
    assert [row[0] for row in unpruned_rows] == [2, 4]


def test_jobs_on_partitioned_store_match_reference_sql(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "MAX_METRIC_FOLDERS", 4)
    jobs.store_partition(
        spark, awkward_dir, store_dir=str(tmp_path), rows_per_folder=100
    )
    for job in (jobs.observation_query, loads.new_rows, loads.append_dedup):
        assert_matches_reference_sql(
            job(spark, awkward_dir, store_dir=str(tmp_path)), job, awkward_dir
        )


def test_partitioning_preserves_edge_case_metric_names_and_far_future_dates(
    spark, tmp_path
):
    names = [
        "",
        "007",
        "7",
        "Access_pct",
        "a/b=c %",
        "é" * 300,
        layout.SHARED_FOLDER,
        "null",
    ]
    df = make_input_df(spark, "incoming_rows", [{"metric": name} for name in names])
    df = df.withColumn("timestamp", F.timestamp_seconds(F.col("row_id") * 10**11))
    store = ObservationStore(spark, str(tmp_path))
    store.insert(df)
    columns = ("metric", F.unix_micros("timestamp"))
    store.compact(rows_per_folder=1)
    assert values(store.read().select(*columns)) == values(df.select(*columns))
    assert values(store.read(ObservationRequest(metrics=["", "007"])), "metric") == [
        ("",),
        ("007",),
    ]
    assert store.read_near(df).count() == len(names)


def test_small_commit_is_pruned_only_when_summary_has_time_range(spark, tmp_path):
    store = ObservationStore(spark, str(tmp_path))
    for year in (2001, 2020):
        store.insert(
            make_input_df(spark, "incoming_rows", [{"timestamp": at(f"{year}-06-01")}])
        )
    recent_request = ObservationRequest(start="2020-06-01")
    assert len(store.read(recent_request).inputFiles()) == 1
    summary_path = Path(store.table.folder(store.table.commits()[0], "summary.json"))
    summary_path.with_name(".summary.json.crc").write_bytes(b"")
    summary_path.write_text(
        json.dumps({"n_rows": 1, "last_id": 1, "is_partitioned": False})
    )
    assert (len(store.read(recent_request).inputFiles()), store.read().count()) == (
        2,
        2,
    )
