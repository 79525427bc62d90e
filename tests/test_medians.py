"""Tests for the rounding used in median imputation."""

import math

import numpy as np
from pyspark.sql import functions as F

from gridlens.models.imputation import MEDIAN_BITS, _leading_bits
from tests.support import get_query_plan


def test_rounds_to_significant_bits_without_power_or_log2(spark):
    def compute_expected(value: float) -> float:
        mantissa, exponent = math.frexp(value)
        return math.ldexp(round(mantissa * 2**MEDIAN_BITS), exponent - MEDIAN_BITS)

    rng = np.random.default_rng(0)
    wide_range_values = rng.normal(size=2_000) * 10.0 ** rng.integers(-300, 306, 2_000)
    rows = [
        (value,)
        for value in np.concatenate(
            [np.arange(-4_200, 4_200) / 2, wide_range_values]
        ).tolist()
    ]
    result_df = spark.createDataFrame(rows, "value double").select(
        "*", _leading_bits(F.col("value"))
    )
    assert "POWER" not in get_query_plan(result_df) and "LOG2" not in get_query_plan(
        result_df
    )
    assert all(
        rounded == compute_expected(value) for value, rounded in result_df.collect()
    )
