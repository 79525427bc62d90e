"""Test batch scoring for large ensembles. All readings are synthetic."""

import math

import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import functions as F

from gridlens.models import outage
from gridlens.models.outage import BoostingConfig, OutageModel
from gridlens.session import session_settings
from tests.test_boosting import FEATURES, readings


def test_standard_model_uses_batch_scoring():
    assert (
        outage.STANDARD.rounds * outage.STANDARD.max_depth > outage.MAX_STEPS_ROW_BY_ROW
    )


@pytest.mark.parametrize(
    ("features", "fill_missing"), [(FEATURES, False), (["a"], True)]
)
def test_batch_scoring_matches_mllib_probabilities(
    spark, monkeypatch, features, fill_missing
):
    def predict_probabilities() -> dict:
        return dict(
            model.predict(df, fill_missing).select("row_id", "probability").collect()
        )

    edge_cases = F.array(F.lit(None), F.lit(math.nan), F.lit(math.inf), "a")
    df = readings(spark, 500).withColumn("a", edge_cases[F.least("row_id", F.lit(3))])
    model = OutageModel.fit(df, BoostingConfig(rounds=3, max_depth=3), features)
    expected = predict_probabilities()
    monkeypatch.setattr(outage, "MAX_STEPS_ROW_BY_ROW", 0)
    monkeypatch.setattr(GBTClassificationModel, "transform", None)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert predict_probabilities() == pytest.approx(expected, abs=1e-14)
