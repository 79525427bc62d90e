"""Tests for column expressions, using hand-computed edge cases."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlens.functions import moments, risk, utc
from gridlens.functions.numbers import parse_number, round_even
from gridlens.functions.tiers import ACCESS_TIERS, TRANSITION_TIERS, tier
from tests.support import at, make_input_df, records, values


def assert_maps(spark, column_fn, cases: dict, input_type: str = "double") -> None:
    """Assert that ``column_fn`` maps each key of ``cases`` to its value."""
    inputs = F.array(*(F.lit(value).cast(input_type) for value in cases))
    result_df = (
        spark.range(1)
        .select(F.explode(inputs).alias("x"))
        .select(column_fn(F.col("x")))
    )
    assert dict(zip(cases, result_df.toArrow()[0].to_pylist())) == cases


def test_round_even_scales_double_then_rounds_half_to_even(spark):
    assert_maps(
        spark,
        lambda x: round_even(x, 1),
        {0.25: 0.2, 0.75: 0.8, -0.25: -0.2, None: None},
    )
    assert_maps(spark, lambda x: round_even(x, 2), {1.005: 1.0, 1.015: 1.01})


def test_parse_number_accepts_only_plain_finite_numbers(spark):
    valid = {"0": 0.0, "-1.5": -1.5, "+2.": 2.0, ".5": 0.5, "1E3": 1000.0}
    invalid = [
        "",
        " 1",
        "1\n",
        "1,204.5",
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "--",
    ]
    assert_maps(spark, parse_number, valid | dict.fromkeys(invalid), "string")


def test_periods_start_at_midnight_utc(spark):
    start_dates = {
        "2021": "2021-01-01",
        "2024-03": "2024-03-01",
        "2024-02-29": "2024-02-29",
    }
    valid = {period: at(start) for period, start in start_dates.items()}
    invalid = ["2023-02-29", "2024-13", "2024-Q1", "2024-3", "2024-03-01 10:00", ""]
    assert_maps(spark, utc.parse_period, valid | dict.fromkeys(invalid), "string")


def test_parse_instant_requires_utc_offset(spark):
    valid = {
        "2024-10-27T02:00:00+02:00": at("2024-10-27 00:00"),
        "2024-10-27T02:00:00+01:00": at("2024-10-27 01:00"),
        "2024-10-27T02:00-0130": at("2024-10-27 03:30"),
        "2024-10-27T02:00:00.25Z": at("2024-10-27 02:00:00.25"),
    }
    invalid = ["2024-10-27T02:00:00", "2024-10-27", "2024-10-27T25:00:00Z", ""]
    assert_maps(spark, utc.parse_instant, valid | dict.fromkeys(invalid), "string")


def test_day_and_hour_use_utc_including_before_epoch(spark):
    pre_epoch = at("1969-12-31 23:59:59.5")
    day_cases = {pre_epoch: date(1969, 12, 31), at("2024-06-01"): date(2024, 6, 1)}
    assert_maps(spark, utc.day, day_cases, "timestamp")
    assert_maps(spark, utc.hour, {pre_epoch: 23, at("2024-06-01"): 0}, "timestamp")


def test_wet_season_is_june_to_november(spark):
    boundaries = {
        "05-31 23:59": False,
        "06-01": True,
        "11-30 23:59": True,
        "12-01": False,
    }
    cases = {at(f"2018-{boundary}"): is_wet for boundary, is_wet in boundaries.items()}
    assert_maps(spark, utc.is_wet_season, cases, "timestamp")


def test_tiers_exclude_lower_bound_and_include_upper_bound(spark):
    access_cases = {
        0: None,
        30: "Critique (<30%)",
        30.01: "Faible (30-60%)",
        85: "Moyen (60-85%)",
        100: "Bon (>85%)",
        100.1: None,
    }
    assert_maps(spark, lambda x: tier(x, ACCESS_TIERS), access_cases)
    transition_cases = {
        0: None,
        10: "Fossile dominant",
        30: "Début transition",
        60: "Transition avancée",
        61: "Leader renouvelable",
    }
    assert_maps(spark, lambda x: tier(x, TRANSITION_TIERS), transition_cases)


def test_risk_level_uses_rounded_score(spark):
    cases = {
        0.2494: "FAIBLE",
        0.2496: "MODÉRÉ",
        0.5: "ÉLEVÉ",
        0.7496: "CRITIQUE",
        None: None,
    }
    assert_maps(spark, lambda p: risk.risk_level(risk.risk_score(p)), cases)


def test_scorecard_uses_strict_thresholds_caps_total_and_skips_missing_values(spark):
    columns = ("generation_mw", "load_mw", "voltage_variance", "temperature")
    readings = [
        dict(zip(columns, (2000.0, 3000.0, 5.0, 38.0)), days_since_maintenance=30),
        dict(zip(columns, (1800.0, 7000.0, 8.5, 39.0)), days_since_maintenance=45),
        dict.fromkeys(columns, math.nan),
        dict.fromkeys(columns) | {"read_at": at("2023-12-01")},
        {"generation_mw": 3000.0, "load_mw": 6000.0},
    ]
    points_df = make_input_df(spark, "grid_telemetry", readings).select(
        "row_id", risk.scorecard_points()
    )
    assert [score for _, score in values(points_df)] == [15, 95, 15, 25, 35]


def test_merge_moments_is_numerically_stable_for_large_mean(spark):
    input_df = spark.range(1000).withColumns(
        {"part": F.col("id") % 7, "x": 1e9 + F.sin("id")}
    )
    partials_df = input_df.groupBy("part").agg(
        moments.aggregate_moments("x").alias("summary")
    )
    merged_df = partials_df.agg(moments.merge_moments("summary").alias("summary"))
    (stats,) = records(merged_df.select(*moments.volatility_columns("summary")))
    assert stats["n_observations"] == 1000
    assert stats["std_mw"] == pytest.approx(
        np.sin(np.arange(1000)).std(ddof=1), rel=1e-6
    )
