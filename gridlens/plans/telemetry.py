"""Jobs that prepare grid telemetry and score it without a trained model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.risk import LABEL, is_labelled
from gridlens.models import scorecard
from gridlens.models.split import with_split
from gridlens.operators import drift, risk, shedding, telemetry
from gridlens.plans.inputs import read_telemetry
from gridlens.sources.tables import read_table
from gridlens.storage.scratch import resolve_output_dir, releasing_scratch
from gridlens.storage.table import publish


def outage_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the outage model's feature table, with one row per reading."""
    return telemetry.build_feature_table(read_telemetry(spark, data_dir))


def telemetry_validate(
    spark: SparkSession, data_dir: str, *, tables_dir: str | None = None
) -> DataFrame:
    """Validate readings for training, quarantine invalid ones and return each reading's status.

    Both outputs are published together, as ``outcome=clean`` and ``outcome=quarantine``.
    """
    grids = read_table(spark, data_dir, "grids")
    outcome = F.when(F.col("status") == "ok", "clean").otherwise("quarantine")
    validated = telemetry.validate(read_telemetry(spark, data_dir), grids)
    routed = validated.withColumn("outcome", outcome)
    published = publish(
        routed, resolve_output_dir(spark, tables_dir, "telemetry"), split_by="outcome"
    )
    return published.select("row_id", "grid_id", "read_at", "status")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled readings to an exact 80/20 train/test split, stratified by label."""
    labelled = read_telemetry(spark, data_dir).filter(is_labelled())
    return with_split(labelled.select("row_id", LABEL), [LABEL])


@releasing_scratch
def unserved_energy(
    spark: SparkSession, data_dir: str, *, max_hold_hours: int = shedding.MAX_HOLD_HOURS
) -> DataFrame:
    """Compute monthly load shedding by country: unserved energy, deficit hours and peak deficit."""
    grids = read_table(spark, data_dir, "grids")
    return shedding.compute_unserved_energy(
        read_telemetry(spark, data_dir), grids, max_hold_hours
    )


def low_generation_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each grid's runs of days with critically low generation and count their outage days."""
    return telemetry.low_generation_spells(read_telemetry(spark, data_dir))


def rule_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's outage probability and risk level using the fixed scorecard."""
    return risk.rule_risk(read_telemetry(spark, data_dir))


def risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each grid's observed outage frequency to a risk score, level and recommended action."""
    return risk.compute_observed_risk(read_telemetry(spark, data_dir))


def flag_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outage rate per grid and month, per grid and across all grids."""
    return risk.flag_rate(read_telemetry(spark, data_dir))


def country_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the latest scorecard risk per country, per region and overall."""
    return risk.country_risk_rollup(
        read_telemetry(spark, data_dir),
        read_table(spark, data_dir, "grids"),
        read_table(spark, data_dir, "countries"),
    )


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of scorecard alerts at every possible threshold."""
    return scorecard.evaluate_alert_thresholds(read_telemetry(spark, data_dir))


@releasing_scratch
def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the scorecard and individual features as outage predictors."""
    return scorecard.compute_roc_auc(read_telemetry(spark, data_dir))


def rule_weights_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the scorecard's factor weights to the observed outages."""
    return scorecard.refit_weights(read_telemetry(spark, data_dir))


@releasing_scratch
def feature_drift(
    spark: SparkSession, data_dir: str, *, first_year: int = 2024
) -> DataFrame:
    """Measure monthly drift in the outage model's features, to indicate when to retrain."""
    return drift.feature_drift(read_telemetry(spark, data_dir), date(first_year, 1, 1))
