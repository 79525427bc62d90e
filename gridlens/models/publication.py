"""Publish a fitted outage model together with its metrics and predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.models.imputation import n_missing
from gridlens.models.outage import OutageModel, TrainingRun, with_answers
from gridlens.operators.joins import spread, union_by_name
from gridlens.operators.telemetry import FEATURES, with_features
from gridlens.storage.table import Table

PREDICTION_COLUMNS = (
    "risk_level",
    "probability_text",
    "action",
    "generation_mw",
    "load_mw",
    "gap_mw",
    "temperature",
)


def publish_model(
    training_run: TrainingRun, telemetry: DataFrame, scenarios: DataFrame, path: str
) -> dict[str, DataFrame]:
    """Save the model and its five datasets under ``path``, then read back and return the datasets.

    They are written in one commit, so readers never see scores and a report from different models.
    """
    model = training_run.model
    spark = telemetry.sparkSession
    score_cols = ("probability", "risk_score", *PREDICTION_COLUMNS, "scored_at")
    scored_readings = with_answers(
        model.score(with_features(spread(telemetry)))
    ).filter("is_scored")
    scored_scenarios = with_answers(model.score(scenarios))
    datasets = {
        "report": training_run.report(),
        "loss_curve": training_run.loss_curve(),
        "importance": model.feature_importance(),
        "readings": scored_readings.select("row_id", "grid_id", *score_cols).join(
            training_run.rows.select("row_id", "split"), "row_id", "left"
        ),
        "scenarios": scored_scenarios.select("scenario_id", "scenario", *score_cols),
    }
    model.save(path, **datasets)
    table = Table(spark, path)
    commit = table.commits()[-1]
    return {
        name: spark.read.schema(df.schema).parquet(table.folder(commit, name))
        for name, df in datasets.items()
    }


def score_readings_and_scenarios(
    model: OutageModel, telemetry: DataFrame, scenarios: DataFrame, split_df: DataFrame
) -> DataFrame:
    """Score every reading and scenario, and report how many features were imputed for each.

    ``split_df`` maps each ``row_id`` used in training or testing to its split.
    """
    readings = with_features(spread(telemetry)).join(split_df, "row_id", "left")
    combined_df = union_by_name(
        readings.selectExpr("'reading' AS kind", "row_id AS id", "split", *FEATURES),
        scenarios.selectExpr("'scenario' AS kind", "scenario_id AS id", *FEATURES),
    )
    return model.score(combined_df, fill_missing=True).select(
        "kind",
        "id",
        n_missing(FEATURES).alias("n_missing"),
        "split",
        "probability",
        "risk_score",
        "risk_level",
    )


def combine_datasets(datasets: dict[str, DataFrame]) -> DataFrame:
    """Union the published datasets in long format, with one row per ``dataset`` and ``item``."""

    def to_long(
        dataset: str, df: DataFrame, item_col: str, value_col: str, *extra_cols: str
    ) -> DataFrame:
        key_cols = (
            F.lit(dataset).alias("dataset"),
            F.col(item_col).cast("string").alias("item"),
        )
        return df.select(*key_cols, F.col(value_col).alias("value"), *extra_cols)

    def cast_to_double(name: str) -> Column:
        return F.col(name).cast("double")

    report = datasets["report"]
    metrics = report.select(*map(cast_to_double, report.columns)).unpivot(
        [], None, "name", "figure"
    )
    return union_by_name(
        to_long("report", metrics, "name", "figure"),
        to_long("train_loss", datasets["loss_curve"], "round_no", "train_log_loss"),
        to_long("test_loss", datasets["loss_curve"], "round_no", "test_log_loss"),
        to_long("importance", datasets["importance"], "feature", "importance"),
        to_long(
            "reading",
            datasets["readings"],
            "row_id",
            "probability",
            "split",
            *PREDICTION_COLUMNS
        ),
        to_long(
            "scenario",
            datasets["scenarios"],
            "scenario_id",
            "probability",
            *PREDICTION_COLUMNS
        ),
    )
