"""Tests that streaming results are independent of batching, failures and retries."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.models.anomaly import AnomalyDetector
from gridlens.models.outage import OutageModel
from gridlens.operators.telemetry import with_features
from gridlens.plans import streams
from gridlens.sources.tables import read_table
from gridlens.storage.store import ObservationStore
from gridlens.storage.table import Table
from gridlens.streaming.observations import ObservationIngestion, SupplyGap
from gridlens.streaming.telemetry import AnomalyAlerts, DeficitEpisodes
from tests.support import (
    assert_matches_reference_sql,
    at,
    make_input_df,
    compute_roc_auc,
    values,
)


def crash_and_resume(job, spark, data_dir, work_dir, after_publishing=True):
    """Fail the second batch's first commit, before Spark checkpoints the batch, then restart."""
    original_publish = Table.publish
    attempts = count()

    def failing_publish(table, commit):
        batch_id = spark.sparkContext.getLocalProperty("streaming.sql.batchId")
        should_fail = batch_id == "1" and next(attempts) == 0
        if after_publishing or not should_fail:
            original_publish(table, commit)
        if should_fail:
            raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "publish", failing_publish)
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            job(spark, data_dir, work_dir=str(work_dir), batches=2)
    return job(spark, data_dir, work_dir=str(work_dir), batches=5)


@pytest.mark.parametrize(
    ("job", "after_publishing"),
    [
        (streams.stream_append_dedup, True),
        (streams.stream_append_dedup, False),
        (streams.stream_rte_demand, True),
        (streams.stream_latest_values, False),
        (streams.stream_volatility, True),
        (streams.stream_supply_gap, True),
        (streams.stream_risk_alerts, True),
        (streams.stream_deficit_episodes, True),
        (streams.stream_deficit_episodes, False),
    ],
)
def test_stream_resumes_after_crash_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, job, after_publishing
):
    result_df = crash_and_resume(job, spark, awkward_dir, tmp_path, after_publishing)
    assert_matches_reference_sql(result_df, job, awkward_dir)


def test_streaming_outage_scores_match_batch_scoring(spark, sample_dir, tmp_path):
    streamed_df = crash_and_resume(
        streams.stream_outage_score, spark, sample_dir, tmp_path
    )
    readings_df = with_features(read_table(spark, sample_dir, "grid_telemetry"))
    batch_df = OutageModel.load(spark, f"{tmp_path}/model").score(readings_df)
    assert values(streamed_df) == values(batch_df, *streamed_df.columns)
    holdout_df = (
        batch_df.filter(utc.year("read_at") >= 2024)
        .select("outage_24h", "probability")
        .dropna()
    )
    assert compute_roc_auc(*zip(*values(holdout_df))) >= 0.70


def test_streaming_anomalies_match_batch_scoring(spark, sample_dir, tmp_path):
    daily_df = crash_and_resume(
        streams.stream_anomaly_alerts, spark, sample_dir, tmp_path
    )
    readings_df = read_table(spark, sample_dir, "grid_telemetry")
    batch_df = AnomalyDetector.load(spark, f"{tmp_path}/model").score(readings_df)
    expected_df = batch_df.groupBy("grid_id", utc.day("read_at")).agg(
        F.count("*"),
        F.count("anomaly_score"),
        F.count_if("is_anomaly"),
        F.min("anomaly_score"),
    )
    assert values(daily_df) == values(expected_df)
    alerts_df = AnomalyAlerts(spark, str(tmp_path), f"{tmp_path}/model").alerts()
    assert values(alerts_df) == values(
        batch_df.filter("is_anomaly"), *alerts_df.columns
    )
    train_rate_df = daily_df.filter(F.year("day") < 2024).agg(
        F.sum("n_anomalies") / F.sum("n_scored")
    )
    assert 0.09 <= train_rate_df.first()[0] <= 0.11


def test_late_reading_merges_two_episodes(spark, tmp_path):
    def make_deficit_df(*timestamps: str):
        rows = [
            {"read_at": at(timestamp), "load_mw": 8000.0} for timestamp in timestamps
        ]
        return make_input_df(spark, "grid_telemetry", rows)

    job = DeficitEpisodes(spark, str(tmp_path))
    job.deliver(make_deficit_df("2020-01-01", "2020-01-04"), "on_time")
    job.drain()
    assert job.result().count() == 2
    job.deliver(make_deficit_df("2020-01-02 12:00"), "late")
    job.drain()
    assert values(job.result()) == [
        (1, at("2020-01-01"), at("2020-01-04"), 3, 4000.0, 0)
    ]


def test_replay_processes_only_appended_rows(spark, tmp_path):
    job = DeficitEpisodes(spark, str(tmp_path))
    for n_rows in (2, 5):
        history_df = make_input_df(
            spark, "grid_telemetry", [{"load_mw": 8000.0}] * n_rows
        )
        assert values(job.replay(history_df, batches=1), "n_readings") == [(n_rows,)]
        assert list((tmp_path / "inbox").iterdir()) == []


@pytest.mark.parametrize("kind", [DeficitEpisodes, SupplyGap])
def test_uses_rocksdb_state_store_regardless_of_session_config(spark, tmp_path, kind):
    job = kind(spark, str(tmp_path))
    job.deliver(
        make_input_df(spark, job.table, [{"load_mw": 8000.0, "metric": "demand_mw"}]),
        "first",
    )
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_running_stream_ingests_new_files_and_quarantines_invalid_rows(spark, tmp_path):
    store = ObservationStore(spark, f"{tmp_path}/store")
    job = ObservationIngestion(spark, str(tmp_path), store)
    query = job.start()
    try:
        job.deliver(
            make_input_df(spark, "incoming_rows", [{"value": 1.0}, {"metric": None}]),
            "first",
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(store.read(), "value") == [(1.0,)]
    assert values(store.find(f"{query.id}-0").rejected(), "reason") == [
        ("missing metric",)
    ]
