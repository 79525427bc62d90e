"""Tests for generation forecasts."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from gridlens.models.forecast import forecast_generation
from gridlens.plans import models
from tests.support import at, make_input_df, values


def test_forecasts_beat_persistence_baseline(spark, sample_dir):
    forecasts_pdf = models.generation_forecast(spark, sample_dir).toPandas()
    assert np.isfinite(forecasts_pdf.forecast_mw).all()
    assert set(forecasts_pdf.horizon_days) == {1, 7}
    for _, group in forecasts_pdf.dropna().groupby("horizon_days"):
        mae = (group.forecast_mw - group.actual_mw).abs().mean()
        assert mae < (group.origin_mw - group.actual_mw).abs().mean()


def test_forecast_ignores_data_after_origin_day(spark):
    noise = np.random.default_rng(6).normal(0, 200, 90)
    readings = [
        {"read_at": at("2023-11-01") + timedelta(days=day), "generation_mw": 4000 + mw}
        for day, mw in enumerate(noise)
    ]

    def get_first_forecasts(rows: list[dict]) -> list[float]:
        forecasts_df = forecast_generation(make_input_df(spark, "grid_telemetry", rows))
        sorted_rows = values(forecasts_df, "origin_day", "horizon_days", "forecast_mw")
        return [mw for _, _, mw in sorted_rows[:2]]

    history = [row for row in readings if row["read_at"] <= at("2024-01-01")]
    assert get_first_forecasts(history) == pytest.approx(get_first_forecasts(readings))


@pytest.mark.parametrize("days_of_history", [0, 20])
def test_forecast_falls_back_to_daily_mean_without_informative_history(
    spark, days_of_history
):
    constant_rows = [
        {"grid_id": 2, "read_at": at("2023-01-01") + timedelta(days=day)}
        for day in range(days_of_history)
    ]
    unseen_rows = [
        {"read_at": at("2024-03-01"), "generation_mw": mw}
        for mw in (0.0, 10.0, math.nan)
    ]
    assert values(
        forecast_generation(
            make_input_df(spark, "grid_telemetry", constant_rows + unseen_rows)
        )
    ) == [
        (1, date(2024, 3, 1), 1, 5.0, 5.0, None),
        (1, date(2024, 3, 1), 7, 5.0, 5.0, None),
    ]
