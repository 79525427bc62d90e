"""Next-day outage predictions are free of data leakage and find the signal in the sample data."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.models import outlook
from gridlens.models.outage import BoostingConfig
from gridlens.models.support import ModelNotTrained, read_model_dataset
from gridlens.plans import models
from gridlens.sources.tables import read_table
from tests.support import at, make_input_df, compute_roc_auc, values, write_tables


def test_daily_target_is_max_valid_label_of_next_calendar_day(spark):
    labels = [
        ("01", 1),
        ("02 00:00", 0),
        ("02 23:59", 1),
        ("03", 0),
        ("03", 2),
        ("04", None),
    ]
    readings = [
        {"read_at": at(f"2024-01-{day_time}"), "outage_24h": label}
        for day_time, label in [*labels, ("06", 1)]
    ]
    features_df = outlook.build_daily_features(
        make_input_df(spark, "grid_telemetry", readings)
    )
    actual = values(features_df, "origin_day", "n_readings", "actual_outage")
    assert [(day.day, *rest) for day, *rest in actual] == [
        (1, 1, 1),
        (2, 2, 0),
        (3, 2, None),
        (4, 1, None),
        (6, 1, None),
    ]


def test_predictions_do_not_leak_future_readings_or_same_day_labels(spark, awkward_dir):
    day = date(2023, 6, 1)
    readings_df = read_table(spark, awkward_dir, "grid_telemetry")
    label = F.when(utc.day("read_at") < day, F.col("outage_24h"))
    as_of_df = readings_df.where(utc.day("read_at") <= day).withColumn(
        "outage_24h", label
    )
    predictions = []
    for df in (readings_df, as_of_df):
        features_df = outlook.build_daily_features(df)
        model = outlook.fit(
            features_df, day, BoostingConfig(rounds=2, max_depth=3, min_leaf_rows=2)
        )
        scoring_df = features_df.where(F.col("origin_day") == day).drop("actual_outage")
        predictions.append(values(model.predict(scoring_df, fill_missing=True)))
    assert predictions[0] == predictions[1] != []


def test_model_ranks_next_day_outages_and_scores_unseen_grids(
    spark, sample_dir, tmp_path
):
    model_options = {"model_dir": f"{tmp_path}/model"}
    predictions = models.outage_outlook(spark, sample_dir, **model_options).toPandas()
    assert (
        predictions.probability.between(0, 1).all()
        and predictions.origin_day.min().year == 2024
    )
    labeled = predictions.dropna()
    auc = compute_roc_auc(labeled.actual_outage, labeled.probability)
    assert 0.68 <= auc <= 0.90
    quality_df = read_model_dataset(spark, model_options["model_dir"], "quality")
    assert quality_df.first().auc_roc == pytest.approx(auc)

    unseen = [
        {
            "grid_id": -1,
            "read_at": at("2025-01-01"),
            "load_mw": None,
            "temperature": None,
        }
    ]
    data_dir = write_tables(tmp_path, grid_telemetry=unseen)
    assert (
        0
        < models.outage_outlook(spark, data_dir, **model_options, train=False)
        .first()
        .probability
        < 1
    )
    with pytest.raises(ModelNotTrained):
        models.outage_outlook(spark, data_dir)
