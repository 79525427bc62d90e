"""Tests for indicators, using hand-computed cases."""

import math
from datetime import date

from gridlens.operators import dashboard, indicators, oil, selection, series, volatility
from gridlens.operators.selection import ObservationRequest
from tests.support import at, make_input_df, values


def make_yearly_series(
    country_code: str, metric: str, *yearly_values, **fields
) -> list[dict]:
    """Build one observation row per value, for consecutive years starting in 2001."""
    series_key = {"country_code": country_code, "metric": metric, **fields}
    return [
        series_key | {"timestamp": at(f"{year}-01-01"), "value": value}
        for year, value in enumerate(yearly_values, 2001)
    ]


def test_access_gap_uses_latest_non_missing_value_per_column(spark):
    rows = [
        {"timestamp": at("2020-01-01"), "country_name": "Old", "value": 40.0},
        {"timestamp": at("2021-01-01"), "country_name": "New", "value": math.nan},
        {"country_code": "TIE", "source": "b", "value": 2.0},
        {"country_code": "TIE", "source": "a", "value": 1.0},
        {"country_code": "TIE", "source": None, "value": 3.0},
        {"country_code": "VOID"},
    ]
    assert values(
        indicators.access_gap(make_input_df(spark, "observations", rows))
    ) == [
        ("KEN", "New", 40.0, 60.0, "Faible (30-60%)"),
        ("TIE", None, 2.0, 98.0, "Critique (<30%)"),
        ("VOID", None, None, None, None),
    ]


def test_access_warning_lists_bottom_three_even_when_access_is_high(spark):
    access_rates = {"A": 99.0, "B": None, "C": 90.0, "D": 95.0}
    rows = [
        {"country_code": code, "country_name": code, "value": v}
        for code, v in access_rates.items()
    ]
    worst_df = dashboard.worst_access(make_input_df(spark, "observations", rows))
    assert values(worst_df, "position", "value", "warning_names") == [
        (1, 90.0, "C, D, A"),
        (2, 95.0, "C, D, A"),
        (3, 99.0, "C, D, A"),
    ]


def test_volatility_pools_generation_with_demand(spark):
    rows = [
        *make_yearly_series("A", "generation_mw", 100.0, 200.0, None),
        *make_yearly_series("A", "demand_mw", 300.0),
        *make_yearly_series("FEW", "demand_mw", 1.0, 2.0),
        *make_yearly_series("ZERO", "demand_mw", -1.0, 0.0, 1.0),
    ]
    assert values(
        volatility.demand_volatility(make_input_df(spark, "observations", rows))
    ) == [
        ("A", 200.0, 100.0, 50.0, 200.0, 3),
        ("ZERO", 0.0, 1.0, None, 2.0, 3),
    ]


def test_correlation_strength_uses_signed_coefficient(spark):
    production_by_country = {
        "FALLS": (-1, -2, -3, -4, -5),
        "FEW": (1, 2, 3, 4),
        "FLAT": (0.1,) * 5,
        "MIXED": (1, 4, 3, 5, 2),
        "RISES": (2, 4, 6, 8, 10),
    }
    rows = make_yearly_series("GLOBAL", "oil_price_epcbrent", 1, 2, 3, 4, 5)
    for code, yearly_values in production_by_country.items():
        rows += make_yearly_series(code, "oil_production_kbd", *yearly_values)
    observations_df = make_input_df(spark, "observations", rows)
    report_df = oil.price_production_correlation(observations_df, observations_df)
    assert values(report_df, "country_code", "correlation", "interpretation") == [
        ("FALLS", -1.0, "weak"),
        ("FLAT", None, None),
        ("MIXED", 0.3, "moderate"),
        ("RISES", 1.0, "strong"),
    ]


def test_time_bounds_are_inclusive_and_empty_filters_are_ignored(spark):
    observations_df = make_input_df(
        spark, "observations", make_yearly_series("A", "m", 1.0, 2.0, 3.0, 4.0)[::-1]
    )
    request = ObservationRequest(
        country_codes=[], start=date(2002, 1, 1), end="2003-01-01"
    )
    assert [
        row.value for row in selection.query(observations_df, request).collect()
    ] == [2.0, 3.0]


def test_tier_periods_are_contiguous_and_include_null_tier(spark, either_size):
    rows = make_yearly_series(
        "A", "access_pct", 0.0, 0.0, 10.0, None, 20.0, 25.0, 30.0, 50.0, 10.0
    )
    history = values(
        indicators.access_tier_history(make_input_df(spark, "observations", rows))
    )
    assert [(start.year, end and end.year, n) for _, start, end, _, n in history] == [
        (2001, 2003, 2),
        (2003, 2008, 4),
        (2008, 2009, 1),
        (2009, None, 1),
    ]


def test_fill_missing_years_interpolates_without_extrapolating(spark):
    rows = make_yearly_series("A", "access_pct", None, 10.0, None, math.nan, 40.0, None)
    filled_df = series.fill_missing_years(make_input_df(spark, "observations", rows))
    assert values(filled_df, "timestamp", "value") == [
        (at("2003-01-01"), 20.0),
        (at("2004-01-01"), 30.0),
    ]
