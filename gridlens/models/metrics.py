"""Binary classification metrics for outage predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.risk import is_outage
from gridlens.operators.ordering import sort_into_slices, with_prior_sum


def label_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count labelled rows with and without an outage."""
    return [
        F.count_if(is_outage()).alias("positives"),
        F.count_if(~is_outage()).alias("negatives"),
    ]


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 where the ratio is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def evaluate(
    scored_df: DataFrame,
    keys: Sequence[str] = (),
    score_col: str = "probability",
    threshold: float = 0.5,
) -> DataFrame:
    """Compute class counts, precision, recall and ROC AUC for each group of labelled rows.

    Scores above ``threshold`` are predicted positive. The AUC is exact: a cumulative sum over the
    distinct scores counts the negatives ranked below each positive, with ties counting as half.
    It is null unless both classes are present.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    score_counts = sort_into_slices(
        scored_df.groupBy(*keys, score_col).agg(*label_count_aggregates()),
        *keys,
        score_col
    )
    concordant_pairs = positives * (F.col("negatives_below") + negatives / 2)
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    predicted_positives = F.sum(
        F.when(F.col(score_col) > threshold, positives + negatives)
    )
    true_positives = F.sum(F.when(F.col(score_col) > threshold, positives))
    return (
        with_prior_sum(score_counts, keys, "negatives_below", negatives)
        .groupBy(*keys)
        .agg(
            F.coalesce(F.sum(positives), F.lit(0)).alias("n_positive"),
            F.coalesce(F.sum(negatives), F.lit(0)).alias("n_negative"),
            ratio_or_zero(true_positives, predicted_positives).alias("precision"),
            ratio_or_zero(true_positives, F.sum(positives)).alias("recall"),
            F.try_divide(F.sum(concordant_pairs), total_pairs).alias("auc_roc"),
        )
    )
