"""Jobs that train, evaluate and apply the outage, anomaly and forecast models.

A job that applies the outage model loads it from ``model_dir`` and fails if none is saved there.
Without ``model_dir`` it first trains and saves a model on the telemetry in ``data_dir``.
"""

import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import risk
from gridlens.models import (
    anomaly,
    explanation,
    forecast,
    outage,
    outlook,
    per_country,
    publication,
    scenarios,
    validation,
)
from gridlens.models.support import read_model_dataset
from gridlens.operators.joins import spread
from gridlens.operators.telemetry import with_features
from gridlens.plans.inputs import read_telemetry
from gridlens.sources.tables import read_table
from gridlens.storage.scratch import (
    materialize,
    resolve_output_dir,
    releasing_scratch,
    scratch_scope,
)
from gridlens.storage.table import publish

log = logging.getLogger(__name__)


@releasing_scratch
def outage_train(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    rounds: int = outage.STANDARD.rounds,
    max_depth: int = outage.STANDARD.max_depth,
    positive_weight: int = outage.STANDARD.positive_weight,
) -> DataFrame:
    """Train and save the outage model, and return its holdout metrics."""
    config = outage.BoostingConfig(rounds, max_depth, positive_weight=positive_weight)
    training_run = outage.train(read_telemetry(spark, data_dir), config)
    training_run.model.save(resolve_output_dir(spark, model_dir, "outage-model"))
    return training_run.report()


def outage_model_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    rounds: int = outage.STANDARD.rounds,
    max_depth: int = outage.STANDARD.max_depth,
    positive_weight: int = outage.STANDARD.positive_weight,
) -> DataFrame:
    """Train the outage model once and publish it with its derived datasets.

    These are the evaluation report, loss curve, feature importances and predictions for all
    readings and scenarios. The result has one row per dataset and item.
    """
    telemetry_df = read_telemetry(spark, data_dir)
    scenarios_df = read_table(spark, data_dir, "scenarios")
    config = outage.BoostingConfig(rounds, max_depth, positive_weight=positive_weight)
    output_dir = resolve_output_dir(spark, model_dir, "outage-model")
    with scratch_scope():
        training_run = outage.train(telemetry_df, config)
        datasets = publication.publish_model(
            training_run, telemetry_df, scenarios_df, output_dir
        )
    return publication.combine_datasets(datasets)


def outage_loss_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    rounds: int = outage.STANDARD.rounds,
) -> DataFrame:
    """Return training and holdout log loss per boosting round, to show where overfitting starts."""
    telemetry_df = read_telemetry(spark, data_dir)
    with scratch_scope():
        if model_dir is None:
            return outage.train(
                telemetry_df, outage.BoostingConfig(rounds)
            ).loss_curve()
        model = outage.OutageModel.load(spark, model_dir)
        return outage.restore_training_run(telemetry_df, model).loss_curve()


def outage_score(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    scores_dir: str | None = None,
    fill_missing: bool = False,
) -> DataFrame:
    """Score readings with the outage model, skipping incomplete ones unless ``fill_missing`` is set.

    The written table also includes the scoring time and the recommended action for each risk level.
    """
    model = _load_outage_model(spark, data_dir, model_dir)
    unscored_metrics = Observation()
    scores_df = (
        model.score(
            with_features(spread(read_telemetry(spark, data_dir))), fill_missing
        )
        .transform(outage.with_answers)
        .observe(unscored_metrics, F.count_if(~F.col("is_scored")).alias("readings"))
        .filter("is_scored")
        .select(
            "row_id",
            "grid_id",
            "probability",
            "risk_score",
            "risk_level",
            "generation_mw",
            "load_mw",
            "gap_mw",
            "temperature",
            "action",
            "scored_at",
        )
    )
    published_df = publish(
        scores_df, resolve_output_dir(spark, scores_dir, "outage-scores")
    )
    log.info("Not scored for lack of a feature: %s", unscored_metrics.get)
    return published_df.drop("action", "scored_at")


def feature_importance(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Rank the outage model's eleven features by importance."""
    return _load_outage_model(spark, data_dir, model_dir).feature_importance()


def scenario_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    names: Sequence[str] | None = None,
    presets: bool = False,
    full: bool = False,
    fill_missing: bool = False,
) -> DataFrame:
    """Score the what-if scenarios table, optionally adding the presets or filtering by name.

    ``full`` adds the formatted percentage, the recommended action and the key features. With
    ``fill_missing``, scenarios with missing features are scored too.
    """
    scenarios_df = read_table(spark, data_dir, "scenarios")
    if presets:
        scenarios_df = scenarios_df.union(
            scenarios.preset_scenarios(spark, datetime.now(timezone.utc).date())
        )
    model = _load_outage_model(spark, data_dir, model_dir)
    return scenarios.score_scenarios(model, scenarios_df, names, full, fill_missing)


def outage_missing_inputs(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    rounds: int = outage.STANDARD.rounds,
    max_depth: int = outage.STANDARD.max_depth,
) -> DataFrame:
    """Train on complete and incomplete readings, then score every reading and scenario.

    The model is saved with its imputation values, its train/holdout assignment (``split``) and its
    metrics on complete and on incomplete holdout readings (``quality``).
    """
    telemetry_df = read_telemetry(spark, data_dir)
    scenarios_df = read_table(spark, data_dir, "scenarios")
    output_dir = resolve_output_dir(spark, model_dir, "outage-model")
    with scratch_scope():
        training_run = outage.train(
            telemetry_df, outage.BoostingConfig(rounds, max_depth, incomplete_rows=True)
        )
        split_df = training_run.rows.select("row_id", "split")
        training_run.model.save(
            output_dir, split=split_df, quality=training_run.report_by_completeness()
        )
    for row in read_model_dataset(spark, output_dir, "quality").collect():
        log.info("Held-out quality: %s", row.asDict())
    model = outage.OutageModel.load(spark, output_dir)
    split_df = read_model_dataset(spark, output_dir, "split")
    return publication.score_readings_and_scenarios(
        model, telemetry_df, scenarios_df, split_df
    )


def outage_explain(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return the feature contributions to each reading's outage risk, and its top risk driver."""
    trees = explanation.load_trees(
        spark, _outage_model_folder(spark, data_dir, model_dir)
    )
    features_df = with_features(spread(read_telemetry(spark, data_dir)))
    return explanation.explain(trees, features_df, "row_id", "grid_id")


def outage_outlook(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    first_day: str = "2024-01-01",
    train: bool = True,
) -> DataFrame:
    """Predict each grid's outage risk 24 to 48 hours ahead, for every day from ``first_day`` on.

    The model is trained on earlier days and saved with its evaluation metrics (``quality``).
    If ``train`` is false, the model in ``model_dir`` is used without retraining.
    """
    output_dir = resolve_output_dir(spark, model_dir, "outlook-model")
    start_date = date.fromisoformat(first_day)
    features_df = materialize(
        outlook.build_daily_features(read_telemetry(spark, data_dir))
    )
    scoring_df = features_df.filter(F.col("origin_day") >= start_date)
    if train:
        with scratch_scope():
            model = outlook.fit(features_df, start_date)
            model.save(
                output_dir,
                quality=outlook.report(
                    outlook.predict_next_day_risk(model, scoring_df)
                ),
            )
        log.info(
            "Warnings: %s",
            read_model_dataset(spark, output_dir, "quality").first().asDict(),
        )
    return outlook.predict_next_day_risk(
        outage.OutageModel.load(spark, output_dir), scoring_df
    )


@releasing_scratch
def outage_backtest(
    spark: SparkSession, data_dir: str, *, year: int = 2024
) -> DataFrame:
    """Run a walk-forward backtest of the outage model: train on history, score the next quarter."""
    return validation.backtest(read_telemetry(spark, data_dir), year)


@releasing_scratch
def outage_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate each tree depth and positive class weight, and flag the best combination."""
    return validation.tune(read_telemetry(spark, data_dir))


@releasing_scratch
def country_outage_models(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Train and save an outage model per country, and return each model's holdout metrics."""
    return per_country.train(
        read_telemetry(spark, data_dir),
        read_table(spark, data_dir, "grids"),
        resolve_output_dir(spark, model_dir, "country-models"),
    )


def anomaly_fit(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Fit and save the isolation forest with its alert threshold, and summarize its trees."""
    detector, _ = anomaly.fit(read_telemetry(spark, data_dir))
    return detector.save(
        spark, resolve_output_dir(spark, model_dir, "anomaly-detector")
    )


def anomaly_detect(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return anomalous grid readings, using a saved or newly fitted detector."""
    telemetry_df = read_telemetry(spark, data_dir)
    reading_cols = ["row_id", "grid_id", "read_at", *anomaly.FEATURES]
    if model_dir is None:
        _, scored_df = anomaly.fit(telemetry_df, keep=reading_cols)
        anomalies_df = scored_df.filter("is_anomaly")
    else:
        anomalies_df = anomaly.AnomalyDetector.load(spark, model_dir).detect(
            telemetry_df
        )
    return anomalies_df.select(*reading_cols, "anomaly_score", "is_anomaly")


@releasing_scratch
def anomaly_outage_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outage rates after anomalous and normal readings."""
    _, scored_df = anomaly.fit(read_telemetry(spark, data_dir), keep=[risk.LABEL])
    return anomaly.outage_lift(scored_df)


def generation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each grid's generation one and seven days ahead, for every day from 2024 on."""
    return forecast.forecast_generation(read_telemetry(spark, data_dir))


def _load_outage_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> outage.OutageModel:
    return outage.OutageModel.load(
        spark, _outage_model_folder(spark, data_dir, model_dir)
    )


def _outage_model_folder(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> str:
    if model_dir is None:
        model_dir = resolve_output_dir(spark, None, "outage-model")
        with scratch_scope():
            outage.train(read_telemetry(spark, data_dir)).model.save(model_dir)
    return model_dir
