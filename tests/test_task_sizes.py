"""Tests that sort parallelism scales with input size and the session config is preserved."""

import pyarrow.parquet as pq
import pytest

from gridlens import session
from gridlens.plans import loads, store
from gridlens.storage.scratch import materialize
from tests.support import assert_matches_reference_sql


def get_max_stage_tasks(spark, job_group: str) -> int:
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


@pytest.mark.parametrize("job", [loads.append_dedup, store.latest_per_country])
def test_large_store_sort_uses_more_tasks_than_cores(
    spark, sample_dir, monkeypatch, job
):
    monkeypatch.setattr(session, "SORTED_SCAN_BYTES", 6_000)
    sc = spark.sparkContext
    original_conf = spark.conf.getAll
    sc.setLocalProperty("spark.jobGroup.id", job.__name__)
    try:
        assert_matches_reference_sql(job(spark, sample_dir), job, sample_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert get_max_stage_tasks(spark, job.__name__) > 4 * sc.defaultParallelism
    assert spark.conf.getAll == original_conf


def test_materialize_splits_narrow_rows_into_multiple_row_groups(spark):
    (file,) = materialize(spark.range(600_000, numPartitions=1)).inputFiles()
    assert pq.read_metadata(file).num_row_groups == 3
