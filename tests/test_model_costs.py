"""Tests for the optimizations that keep outage models efficient at scale. All readings are synthetic."""

import math
import re

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from gridlens.models import binning, boosting, outage
from gridlens.models.imputation import Imputer
from gridlens.models.outage import BoostingConfig, OutageModel
from gridlens.operators.telemetry import FEATURES
from gridlens.session import session_settings
from gridlens.storage.scratch import materialize
from tests import test_boosting
from tests.support import values

JIT_METHOD_LIMIT_BYTES = 8_000


@pytest.fixture(scope="module")
def states(spark):
    feature_cols = {
        name: F.when(F.rand(0) < 0.9, F.randn(seed))
        for seed, name in enumerate(FEATURES)
    }
    df = spark.range(200).toDF("row_id").withColumns(feature_cols)
    return materialize(df.withColumn("outage_24h", (F.rand(99) < 0.3).cast("int")))


def get_max_method_size(df, capsys) -> int:
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.explain("codegen")
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    )


def test_imputation_codegen_stays_under_jit_method_limit(states, capsys):
    imputer = Imputer(dict.fromkeys(FEATURES, 1.0), 0.7)
    assert (
        get_max_method_size(states.select(*imputer.filled), capsys)
        < JIT_METHOD_LIMIT_BYTES
    )


def test_scoring_codegen_stays_under_jit_method_limit(states, capsys):
    model = OutageModel.fit(states, BoostingConfig(rounds=1, max_depth=1))
    for scored_df in (
        outage.with_answers(model.score(states)),
        model.score(states, True),
    ):
        assert get_max_method_size(scored_df, capsys) < JIT_METHOD_LIMIT_BYTES


def test_imputer_falls_back_to_next_estimate_on_overflow(spark):
    medians = dict.fromkeys(FEATURES[:3], 1.0)
    df = spark.createDataFrame(
        [(math.nan, 1e308, -1e308), (-1e308, 1e308, math.inf)], [*medians]
    )
    imputed_rows = list(map(tuple, df.select(*Imputer(medians, 0.5).filled).collect()))
    assert imputed_rows == [(5e307, 1e308, -1e308), (-1e308, 1e308, 1.0)]


def test_value_on_bin_edge_is_assigned_to_lower_bin():
    feature_values = np.array([-5.0, 1.0, 1.5, 2.0, 7.0])
    assert binning._assign_bins(np.array([1.0, 2.0]), feature_values).tolist() == [
        0,
        0,
        1,
        1,
        2,
    ]
    assert binning._assign_bins(np.array([]), feature_values).tolist() == [0] * 5


def test_bins_are_cached_once_across_rounds(spark, monkeypatch):
    cached_shapes, original_persist = [], RDD.persist

    def spy_persist(rdd, storage_level):
        cached_rdd = original_persist(rdd, storage_level)
        cached_shapes.append(
            [
                getattr(part, "shape", ())
                for entry in cached_rdd.collect()
                for part in entry
            ]
        )
        return cached_rdd

    monkeypatch.setattr(RDD, "persist", spy_persist)
    config = BoostingConfig(rounds=3, max_depth=1, partitions=2)
    OutageModel.fit(test_boosting.readings(spark, 300), config, test_boosting.FEATURES)
    feature_dims = (len(test_boosting.FEATURES),)
    assert (
        sum(
            any(shape[:-1] == feature_dims for shape in shapes)
            for shapes in cached_shapes
        )
        == 1
    )


def test_model_is_independent_of_sampling_prefetch_size(spark, monkeypatch):
    df = test_boosting.readings(spark, 1_000)
    predictions = []
    for prefetch_size in (1, 3):
        monkeypatch.setattr(boosting, "ROUNDS_PER_DRAW", prefetch_size)
        monkeypatch.setattr(boosting, "CHOICES_AHEAD", prefetch_size)
        model = OutageModel.fit(
            df, BoostingConfig(4, 2, partitions=2), test_boosting.FEATURES
        )
        predictions.append(values(model.predict(df), "row_id", "probability"))
    assert predictions[0] == predictions[1]
