"""Median imputation for several overlapping subsets of rows. All readings are synthetic."""

import math
from datetime import timedelta

from pyspark.sql import functions as F

from gridlens.models import imputation, validation
from gridlens.models.imputation import Imputer
from gridlens.models.outage import BoostingConfig, OutageModel
from gridlens.operators.telemetry import FEATURES
from tests.support import at, make_input_df


def test_fit_each_computes_medians_per_condition(spark):
    rows = [
        (1, 1.0),
        (1, 1.0),
        (2, 4.0),
        (2, 8.0),
        (2, None),
        (3, math.nan),
        (None, 64.0),
    ]
    df = spark.createDataFrame(rows, "day int, a double")
    day = F.col("day")
    conditions = [day <= 1, day <= 2, day >= 2, day == 3, day > 3, F.lit(True)]
    expected = [Imputer({"a": median}) for median in (1.0, 2.5, 6.0, 0.0, 0.0, 4.0)]
    assert Imputer.fit_each(df, ["a"], conditions) == expected
    assert Imputer.fit_each(df, ["a"], conditions * 10) == expected * 10


def test_backtest_computes_medians_for_all_training_windows_in_one_pass(
    spark, monkeypatch
):
    passes = []
    fits = []
    original_leading_bits = imputation._leading_bits
    original_fit = OutageModel.fit

    def leading_bits_spy(value):
        passes.append(value)
        return original_leading_bits(value)

    def fit_spy(train_df, *args, **kwargs):
        fits.append((train_df, model := original_fit(train_df, *args, **kwargs)))
        return model

    monkeypatch.setattr(imputation, "_leading_bits", leading_bits_spy)
    monkeypatch.setattr(OutageModel, "fit", fit_spy)
    readings = [
        {
            "read_at": at("2023-12-01") + timedelta(day),
            "oil_price": day / 2,
            "outage_24h": day % 2,
        }
        for day in range(150)
    ]
    validation.backtest(
        make_input_df(spark, "grid_telemetry", readings), settings=BoostingConfig(1, 1)
    )
    assert len(passes) == 1
    assert sorted(model.imputer.medians["oil_price"] for _, model in fits) == [
        7.5,
        30.25,
    ]
    assert all(
        model.imputer == Imputer.fit(train_df, FEATURES) for train_df, model in fits
    )
