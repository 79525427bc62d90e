"""Test block-based gradient boosting against MLlib's GBTClassifier. All readings are synthetic."""

import subprocess
import sys
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from gridlens.models import binning, boosting, histograms
from gridlens.models.outage import BoostingConfig, OutageModel
from tests.support import values

FEATURES = ["a", "b", "c", "d", "e"]


def readings(spark, n_rows: int):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.normal(size=(n_rows, len(FEATURES))), columns=FEATURES)
    pdf["e"] = pdf.e.round()
    logits = pdf.a + pdf.b * pdf.c + pdf.e / 2 + rng.logistic(size=n_rows)
    return spark.createDataFrame(
        pdf.assign(row_id=pdf.index, outage_24h=(logits > 1).astype(int))
    )


@pytest.mark.parametrize(("count", "weight"), [(3_000, 1), (12_000, 3)])
def test_model_matches_mllib_with_same_seed(spark, monkeypatch, count, weight):
    monkeypatch.setattr(binning, "ROWS_PER_BLOCK", 900)
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 2)
    df = readings(spark, count)
    config = BoostingConfig(rounds=5, max_depth=3, positive_weight=weight, partitions=3)
    model = OutageModel.fit(df, config, FEATURES)

    sorted_df = df.repartition(3, "row_id").sortWithinPartitions("row_id")
    train_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        sorted_df
    )
    gbt_model = GBTClassifier(
        labelCol="outage_24h",
        weightCol="weight",
        maxIter=5,
        maxDepth=3,
        subsamplingRate=0.8,
        featureSubsetStrategy="0.8",
        minInstancesPerNode=20,
        seed=42,
    ).fit(train_df.withColumn("weight", 1.0 + (weight - 1) * F.col("outage_24h")))
    reference = OutageModel(spark, gbt_model, config, model.imputer, model.checksum)
    actual, expected = (
        values(m.predict(df), "row_id", "probability") for m in (model, reference)
    )
    assert np.allclose(actual, expected, rtol=0, atol=1e-10)
    actual, expected = (
        values(m.feature_importance(), "importance") for m in (model, reference)
    )
    assert np.allclose(actual, expected, rtol=0, atol=1e-10)


def test_non_root_levels_aggregate_at_most_half_of_rows(spark, monkeypatch):
    row_counts = []
    original_add_up = histograms.add_up

    def spy_add_up(*args):
        total = original_add_up(*args)
        row_counts.append(total[:, histograms.ROWS, 0].sum())
        return total

    monkeypatch.setattr(histograms, "add_up", spy_add_up)
    config = BoostingConfig(rounds=1, max_depth=4, row_share=1.0, partitions=2)
    OutageModel.fit(readings(spark, 2_000), config, FEATURES)
    assert (
        len(row_counts) == 4 and row_counts[0] == 2_000 and max(row_counts[1:]) <= 1_000
    )


def test_fit_cleans_up_cached_rdds_and_checkpoints(spark, monkeypatch):
    def get_persisted_resources() -> set:
        sc = spark.sparkContext
        checkpoint_dirs = Path(urlparse(sc.getCheckpointDir()).path).glob("rdd-*")
        return {*checkpoint_dirs, *sc._jsc.getPersistentRDDs().keys()}

    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 1)
    before = get_persisted_resources()
    OutageModel.fit(
        readings(spark, 300),
        BoostingConfig(rounds=4, max_depth=1, partitions=2),
        FEATURES,
    )
    assert get_persisted_resources() <= before


def test_tasks_deserialize_without_gridlens_installed(tmp_path):
    tasks = [
        histograms.tally,
        histograms.with_tree,
        histograms.with_draw,
        binning._rebatch_as_tables,
    ]
    script = "import pickle, sys; sys.modules['gridlens'] = None; pickle.load(sys.stdin.buffer)"
    serialized = cloudpickle.dumps(tasks)
    subprocess.run(
        [sys.executable, "-c", script], input=serialized, cwd=tmp_path, check=True
    )
