"""Tests for outage risk scoring of readings and scenarios with missing features."""

import math

import numpy as np
import pytest

from gridlens.models import outage
from gridlens.models.imputation import POWER, Imputer
from gridlens.models.support import read_model_dataset
from gridlens.operators.telemetry import FEATURES, with_features
from gridlens.plans import models
from gridlens.sources.tables import read_table
from tests.support import make_input_df, compute_roc_auc, values


def test_imputer_derives_missing_features_before_falling_back_to_median(spark):
    features = [*POWER, "month", "is_wet_season", "temperature"]
    schema = ", ".join(f"{name} double" for name in features)
    train_rows = [
        (supply, 2 * supply, supply, 3.0, 0.0, None) for supply in (10.0, 20.0, 9000.0)
    ]
    imputer = Imputer.fit(spark.createDataFrame(train_rows, schema), features)
    cases = {
        (1.0, 2.0, 7.0, 8.0, 0.0, -3.0): (1, 2, 7, 8, 0, -3),
        (None, 500.0, 100.0, 8.0, None, None): (400, 500, 100, 8, 1, 0),
        (math.nan, 500.0, None, None, None, math.inf): (250, 500, 250, 3, 0, 0),
        (300.0, -math.inf, None, 1.0, None, 1.0): (300, 600, 300, 1, 0, 1),
        (None,) * 6: (20, 40, 20, 3, 0, 0),
    }
    imputed_df = spark.createDataFrame(list(cases), schema).select(*imputer.filled)
    assert list(map(tuple, imputed_df.collect())) == list(cases.values())


def test_imputer_is_fit_on_training_rows_only_and_saved_with_model(spark, tmp_path):
    readings = [
        {"outage_24h": i % 2, "temperature": None if i % 7 == 0 else float(i)}
        for i in range(100)
    ]
    config = outage.BoostingConfig(rounds=1, max_depth=1, incomplete_rows=True)
    training = outage.train(make_input_df(spark, "grid_telemetry", readings), config)
    assert (training.n_train, training.n_test) == (80, 20)
    train_temperatures = values(
        training.rows.where("split = 'train'").dropna(), "temperature"
    )
    assert training.model.imputer.medians["temperature"] == np.median(
        train_temperatures
    )
    training.model.save(str(tmp_path))
    assert (
        outage.OutageModel.load(spark, str(tmp_path)).imputer == training.model.imputer
    )


def test_scores_every_row_and_reports_quality_metrics(spark, sample_dir, tmp_path):
    predictions_pdf = models.outage_missing_inputs(
        spark, sample_dir, model_dir=str(tmp_path), rounds=15, max_depth=3
    ).toPandas()
    assert (
        predictions_pdf.probability.between(0, 1).all()
        and predictions_pdf.risk_level.notna().all()
    )
    predictions_pdf = predictions_pdf.set_index(["kind", "id"]).sort_index()
    readings_pdf = with_features(
        read_table(spark, sample_dir, "grid_telemetry")
    ).toPandas()
    scenarios_pdf = read_table(spark, sample_dir, "scenarios").toPandas()
    for kind, pdf in [("reading", readings_pdf), ("scenario", scenarios_pdf)]:
        pdf = pdf.set_index(pdf.columns[0]).sort_index()
        missing_counts = (~np.isfinite(pdf[list(FEATURES)])).sum(axis=1)
        assert predictions_pdf.n_missing[kind].to_dict() == missing_counts.to_dict()

    scored_pdf = predictions_pdf.loc["reading"].assign(
        label=readings_pdf.set_index("row_id").outage_24h
    )
    assert scored_pdf.split.notna().equals(scored_pdf.label.isin([0, 1]))
    for _, splits in scored_pdf.groupby("label").split:
        assert (splits == "test").sum() == round(0.2 * len(splits))
    quality_pdf = (
        read_model_dataset(spark, str(tmp_path), "quality")
        .toPandas()
        .set_index("is_complete")
    )
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    for is_complete, min_auc in [(True, 0.70), (False, 0.66)]:
        pdf = test_pdf[(test_pdf.n_missing == 0) == is_complete]
        auc = compute_roc_auc(pdf.label, pdf.probability)
        assert (
            quality_pdf.auc_roc[is_complete] == pytest.approx(auc, abs=0.0005)
            and auc >= min_auc
        )
        assert quality_pdf.n_test[is_complete] == len(pdf)
