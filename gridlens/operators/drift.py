"""Drift in the outage model's measured features relative to its training period."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.functions.numbers import finite_or_null
from gridlens.operators.joins import join_lookup
from gridlens.operators.ordering import sort_into_slices, with_prior_sum
from gridlens.operators.telemetry import MEASUREMENTS, with_features

MONITORED_FEATURES = (*MEASUREMENTS, "generation_gap")
SEASON_KEYS = ["feature", "month"]
DECILES = 10
# Additive smoothing applied to every bin count to avoid log(0) for empty bins.
SMOOTHING = 0.5


def feature_drift(telemetry: DataFrame, live_from: date) -> DataFrame:
    """Compute the population stability index (``psi``) per feature and UTC month.

    Each month from ``live_from`` onward is compared with baseline (earlier) readings from the same
    calendar month, so seasonality is not mistaken for drift. The bins are the baseline's exact
    deciles, plus one for null and non-finite values, counted in ``n_missing``. ``n_outside`` counts
    values outside the baseline range. Groups with no finite baseline value are omitted.
    """
    month_start = utc.month_start("read_at")
    readings = with_features(telemetry).select(
        "month",
        F.when(month_start >= live_from, month_start).alias("month_start"),
        *(
            finite_or_null(F.col(name).cast("double")).alias(name)
            for name in MONITORED_FEATURES
        ),
    )
    feature_values = readings.unpivot(
        ["month", "month_start"], list(MONITORED_FEATURES), "feature", "value"
    )
    value = F.col("value")
    is_baseline = F.col("month_start").isNull()

    bin_index = sum((F.col(f"edge_{k}") < value).cast("int") for k in range(1, DECILES))
    deciles = _compute_deciles(feature_values.filter(is_baseline & value.isNotNull()))
    monthly_stats = (
        join_lookup(feature_values, deciles, SEASON_KEYS, "inner")
        .withColumn("bin", F.coalesce(bin_index, F.lit(DECILES)))
        .groupBy(*SEASON_KEYS, "month_start")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(value.isNull()).alias("n_missing"),
            F.count_if(~value.between(F.col("lowest"), F.col("highest"))).alias(
                "n_outside"
            ),
            F.array(*map(_smoothed_bin_share, range(DECILES + 1))).alias("shares"),
        )
    )
    baseline_shares = F.max(F.when(is_baseline, F.col("shares"))).over(
        Window.partitionBy(*SEASON_KEYS)
    )
    psi_terms = F.zip_with(
        "shares",
        "expected",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term)
    return (
        monthly_stats.withColumn("expected", baseline_shares)
        .filter(~is_baseline)
        .select(
            "feature",
            "month_start",
            "n_rows",
            "n_missing",
            "n_outside",
            psi.alias("psi"),
        )
    )


def _smoothed_bin_share(number: int) -> Column:
    bin_count = F.count_if(F.col("bin") == number)
    return (bin_count + SMOOTHING) / (F.count("*") + SMOOTHING * (DECILES + 1))


def _compute_deciles(feature_values: DataFrame) -> DataFrame:
    """Compute the min, max and exact decile edges per feature and calendar month.

    Uses cumulative counts over the distinct values, sorted into slices.
    """
    value_counts = sort_into_slices(
        feature_values.groupBy(*SEASON_KEYS, "value").count(), *SEASON_KEYS, "value"
    )
    group_sizes = value_counts.groupBy(*SEASON_KEYS).agg(F.sum("count").alias("size"))
    ranked = join_lookup(
        with_prior_sum(value_counts, SEASON_KEYS, "below", F.col("count")),
        group_sizes,
        SEASON_KEYS,
    )

    def decile_edge(k: int) -> Column:
        """Return the largest value with fewer than k/10 of all values below it."""
        is_within_quantile = DECILES * F.col("below") < k * F.col("size")
        return F.max(F.when(is_within_quantile, F.col("value"))).alias(f"edge_{k}")

    return ranked.groupBy(*SEASON_KEYS).agg(
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        *map(decile_edge, range(1, DECILES)),
    )
