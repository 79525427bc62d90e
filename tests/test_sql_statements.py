"""Every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from gridlens.cli import discover_jobs
from tests.support import (
    ROUNDING_TOLERANCES,
    assert_same_rows,
    run_sql,
    shrunken_limits,
    get_reference_sql,
)

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}


@pytest.fixture(
    scope="module", params=["sample", "awkward", "awkward_as_if_huge", "empty"]
)
def runs(request, spark, sample_dir, awkward_dir, empty_dir):
    """Yield a data directory and a future per selected job. Jobs run concurrently to save time."""
    data_dir = {"sample": sample_dir, "empty": empty_dir}.get(
        request.param, awkward_dir
    )
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
        and item.callspec.params["runs"] == request.param
    ]

    def run_job(name):
        return JOBS_WITH_SQL[name](spark, data_dir).toArrow()

    limits = shrunken_limits(spark) if request.param.endswith("huge") else nullcontext()
    with limits, ThreadPoolExecutor(6) as pool:
        yield data_dir, {name: pool.submit(run_job, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(runs, name):
    data_dir, futures = runs
    expected = run_sql(data_dir, get_reference_sql(JOBS_WITH_SQL[name]))
    assert_same_rows(futures[name].result(), expected, ROUNDING_TOLERANCES.get(name))
