"""Job-specific config overrides never leak into the caller's session."""

from concurrent.futures import ThreadPoolExecutor, wait
from threading import Barrier, Event

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from gridlens.session import session_settings, with_settings
from gridlens.storage.scratch import materialize
from gridlens.streaming.observations import SupplyGap
from gridlens.streaming.telemetry import DeficitEpisodes
from tests.support import make_input_df, values

TIME_ZONE_KEY = "spark.sql.session.timeZone"
UNSET_CONF_KEY = "spark.sql.files.maxRecordsPerFile"


def make_job_with_input(spark, job_class, job_dir):
    job = job_class(spark, str(job_dir))
    job.deliver(
        make_input_df(spark, job.table, [{"load_mw": 8000.0, "metric": "demand_mw"}]),
        "first",
    )
    return job


@pytest.mark.parametrize("second_value", ["5", "7"])
def test_contexts_exited_out_of_order_restore_session_conf(spark, second_value):
    original_conf = spark.conf.getAll
    first = session_settings(spark, {UNSET_CONF_KEY: "5", TIME_ZONE_KEY: "UTC"})
    second = session_settings(
        spark, {UNSET_CONF_KEY: second_value, TIME_ZONE_KEY: "UTC"}
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert (spark.conf.get(UNSET_CONF_KEY), spark.conf.get(TIME_ZONE_KEY)) == (
            second_value,
            "UTC",
        )
    assert spark.conf.getAll == original_conf


def test_invalid_setting_rolls_back_earlier_overrides(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(Exception, match=UNSET_CONF_KEY), session_settings(
        spark, {TIME_ZONE_KEY: "UTC", UNSET_CONF_KEY: "x"}
    ):
        pass
    assert spark.conf.getAll == original_conf


def test_with_settings_isolates_overrides_to_one_query(spark):
    df = spark.range(1).select("id")
    with session_settings(spark, {UNSET_CONF_KEY: "5"}):
        isolated_df = with_settings(df, {TIME_ZONE_KEY: "Asia/Tokyo"})
    assert values(isolated_df.select(F.current_timezone())) == [("Asia/Tokyo",)]
    assert values(df.select(F.current_timezone())) == [("America/St_Johns",)]
    assert isolated_df.sparkSession.conf.getAll == spark.conf.getAll | {
        TIME_ZONE_KEY: "Asia/Tokyo"
    }


def test_concurrent_writes_leave_session_conf_unchanged(spark):
    original_conf = spark.conf.getAll
    with ThreadPoolExecutor(6) as pool:
        row_counts = pool.map(
            lambda n_rows: materialize(spark.range(n_rows)).count(), range(12)
        )
        assert list(row_counts) == list(range(12))
    assert spark.conf.getAll == original_conf


def test_concurrent_streams_use_isolated_settings_and_leave_session_conf_unchanged(
    spark, tmp_path
):
    job_classes = [DeficitEpisodes, SupplyGap] * 2
    jobs = [
        make_job_with_input(spark, job_class, tmp_path / str(n))
        for n, job_class in enumerate(job_classes)
    ]
    original_conf = spark.conf.getAll
    barrier = Barrier(len(jobs))

    def run_stream(job, n_partitions: int):
        barrier.wait()
        settings = {"spark.sql.shuffle.partitions": str(n_partitions)}
        query = job.start(settings=settings, availableNow=True)
        query.awaitTermination()
        return query.lastProgress.stateOperators[0]

    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(run_stream, job, n_partitions)
            for n_partitions, job in enumerate(jobs, 1)
        ]
        while wait(futures, timeout=0.05).not_done:
            assert spark.conf.getAll == original_conf
    state_operators = [future.result() for future in futures]
    assert [operator.numShufflePartitions for operator in state_operators] == [
        1,
        2,
        3,
        4,
    ]
    assert all(
        "rocksdbSstFileSize" in operator.customMetrics for operator in state_operators
    )
    assert spark.conf.getAll == original_conf


def test_listeners_on_caller_session_receive_stream_events(spark, tmp_path):
    terminated = Event()

    class Listener(StreamingQueryListener):
        def onQueryStarted(self, event):
            pass

        def onQueryProgress(self, event):
            pass

        def onQueryTerminated(self, event):
            terminated.set()

    listener = Listener()
    spark.streams.addListener(listener)
    try:
        make_job_with_input(spark, SupplyGap, tmp_path).drain()
        assert terminated.wait(30)
    finally:
        spark.streams.removeListener(listener)
