"""Physical plans push filters down to the scan and avoid unnecessary shuffles and cross joins."""

import re

import pytest

from gridlens.cli import discover_jobs
from gridlens.plans import countries, oil, store
from tests.support import get_query_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_indicator_pushes_down_metric_filter_and_prunes_columns(spark, sample_dir):
    plan = get_query_plan(countries.access_gap(spark, sample_dir))
    assert "EqualTo(metric,access_pct)" in plan
    assert not re.search(r"ReadSchema: .*(created_at|unit|region)", plan)


def test_request_filters_are_pushed_down(spark, sample_dir):
    codes = ["NGA", "ZAF"]
    result_df = store.observation_query(
        spark, sample_dir, country_codes=codes, end="2020-01-01"
    )
    pushed_filters = re.search(r"PushedFilters: .*", get_query_plan(result_df)).group()
    assert (
        "In(country_code, [NGA,ZAF])" in pushed_filters
        and "LessThanOrEqual(timestamp" in pushed_filters
    )


def test_recent_observations_are_limited_before_shuffle(spark, sample_dir):
    assert "row_number(), 20, Partial" in get_query_plan(
        store.recent_observations(spark, sample_dir)
    )


def test_sparse_price_join_does_not_shuffle_readings(spark, sample_dir):
    plan = get_query_plan(oil.oil_price_backfill(spark, sample_dir))
    assert not re.search(r"\) Exchange\nInput .*row_id", plan)


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    [
        ("conform_observations", 0),
        ("outage_features", 0),
        ("rule_risk", 0),
        ("series_align", 0),
        ("access_gap", 1),
        ("access_vs_consumption", 1),
        ("demand_volatility", 1),
        ("dedup_first_wins", 1),
        ("source_reconciliation", 1),
        ("worst_access", 1),
        ("owid_unpivot", 1),
        ("rte_normalize", 1),
        ("rolling_volatility", 2),
        ("series_gaps", 2),
        ("low_generation_spells", 2),
        ("classifier_metrics", 2),
    ],
)
def test_jobs_stay_in_jvm_and_within_shuffle_limit(
    spark, sample_dir, name, most_shuffles
):
    plan = get_query_plan(discover_jobs()[name](spark, sample_dir))
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan)
