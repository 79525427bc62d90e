"""Evaluate the fixed scorecard against observed outages and refit its weights."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions import risk
from gridlens.functions.numbers import is_finite, per_mille, round_even
from gridlens.models.logistic import fit_ridge_logistic
from gridlens.models.metrics import evaluate, label_count_aggregates
from gridlens.models.support import create_summary_df

POINT_STEP = 5
SCORE_COLUMNS = [
    "points",
    "generation_gap",
    "voltage_variance",
    "temperature",
    "days_since_maintenance",
]


def evaluate_alert_thresholds(telemetry: DataFrame) -> DataFrame:
    """Compute the confusion matrix, precision and recall of alerting above each possible score."""
    # The scorecard has only 17 possible scores, so its histogram fits in a single row.
    histogram = (
        telemetry.filter(risk.is_labelled())
        .groupBy(risk.scorecard_points().alias("points"))
        .agg(*label_count_aggregates())
        .agg(F.collect_list(F.struct("points", "positives", "negatives")).alias("bars"))
    )

    def count_readings(label: str, alerted: bool) -> Column:
        buckets = F.filter(
            "bars", lambda bucket: (bucket.points > F.col("threshold")) == alerted
        )
        return F.aggregate(
            buckets, F.lit(0).cast("bigint"), lambda acc, bucket: acc + bucket[label]
        )

    def safe_ratio(numerator: Column, denominator: Column) -> Column:
        return F.coalesce(per_mille(numerator, denominator) / 1000, F.lit(0.0))

    thresholds = F.sequence(
        F.lit(risk.BASE_POINTS), F.lit(risk.MAX_POINTS), F.lit(POINT_STEP)
    )
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    return (
        histogram.withColumn("threshold", F.explode(thresholds))
        .select(
            "threshold",
            count_readings("positives", alerted=True).alias("tp"),
            count_readings("negatives", alerted=True).alias("fp"),
            count_readings("positives", alerted=False).alias("fn"),
            count_readings("negatives", alerted=False).alias("tn"),
        )
        .withColumns(
            {
                "precision": safe_ratio(tp, tp + fp),
                "recall": safe_ratio(tp, tp + fn),
                "outage_rate": safe_ratio(tp + fn, tp + fp + fn + tn),
            }
        )
    )


def compute_roc_auc(telemetry: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of the scorecard points and of four individual measurements."""
    scores_df = (
        telemetry.filter(risk.is_labelled())
        .withColumns(
            {"points": risk.scorecard_points(), "generation_gap": risk.supply_gap()}
        )
        .unpivot(risk.LABEL, SCORE_COLUMNS, "score", "value")
        .filter(is_finite("value"))
    )
    return (
        create_summary_df(telemetry.sparkSession, "score string", score=SCORE_COLUMNS)
        .join(evaluate(scores_df, ["score"], "value"), "score", "left")
        .fillna(0, ["n_positive", "n_negative"])
        .select(
            "score",
            "n_positive",
            "n_negative",
            round_even("auc_roc", 3).alias("auc_roc"),
        )
    )


def refit_weights(telemetry: DataFrame) -> DataFrame:
    """Fit a logistic regression on the scorecard's factors and return weights and odds ratios.

    The factors are binary, so one aggregation reduces any number of readings to at most 128
    combinations, and fitting on their counts is exact.
    """
    terms = {"intercept": F.lit(1), **risk.risk_factors()}
    grouped_rows = (
        telemetry.filter(risk.is_labelled())
        .withColumns(terms)
        .groupBy(*terms)
        .agg(F.count_if(risk.is_outage()), F.count("*"))
        .collect()
    )
    counts = np.array(sorted(grouped_rows), dtype=float).reshape(-1, len(terms) + 2)
    design_matrix = counts[:, :-2]
    positives = counts[:, -2]
    totals = counts[:, -1]
    weights = fit_ridge_logistic(design_matrix, positives, totals)
    return create_summary_df(
        telemetry.sparkSession,
        "term string, n_active bigint, weight double, odds_ratio double",
        term=list(terms),
        n_active=(totals @ design_matrix).astype(np.int64),
        weight=weights,
        odds_ratio=np.exp(weights),
    )
