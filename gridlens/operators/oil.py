"""Join and correlate Brent prices with oil production and grid outages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions import moments, utc
from gridlens.functions.latest import recency_sort_key
from gridlens.functions.numbers import finite_or_null, is_finite, round_even
from gridlens.functions.risk import is_labelled, is_outage
from gridlens.operators.as_of import join_as_of
from gridlens.operators.joins import join_lookup
from gridlens.operators.selection import extract_series, filter_finite_metrics
from gridlens.operators.telemetry import with_country
from gridlens.schema import BRENT, OIL_PRODUCTION, WORLD

MIN_PAIRS = 5
# Strength thresholds apply to the signed correlation, not its absolute value.
STRONG_ABOVE = 0.5
WEAK_BELOW = 0.2


def get_brent_prices(observations: DataFrame) -> DataFrame:
    """Return the finite Brent prices stored under the ``WORLD`` country code."""
    return filter_finite_metrics(observations, BRENT).filter(
        F.col("country_code") == WORLD
    )


def align_output_with_price(observations: DataFrame) -> DataFrame:
    """Join each oil production row to every Brent price with exactly the same timestamp."""
    production = extract_series(observations, OIL_PRODUCTION, "production_kbd")
    prices = extract_series(observations, BRENT, "brent_price").select(
        "timestamp", F.col("id").alias("price_id"), "brent_price"
    )
    return join_lookup(production, prices, ["timestamp"], "inner").select(
        F.col("id").alias("production_id"),
        "price_id",
        "country_code",
        "timestamp",
        "production_kbd",
        "brent_price",
    )


def price_production_correlation(prices: DataFrame, output: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between oil production and the Brent price per country.

    Both arguments hold observations and may be the same DataFrame. Rows sharing a timestamp count
    as their Cartesian product, but the pairs are never materialized: each side is pre-aggregated
    by timestamp and the aggregates are weighted.
    """
    value_moments = moments.aggregate_moments("value")
    price_moments = (
        filter_finite_metrics(prices, BRENT)
        .groupBy("timestamp")
        .agg(value_moments.alias("x"))
    )
    output_moments = (
        filter_finite_metrics(output, OIL_PRODUCTION)
        .groupBy("country_code", "timestamp")
        .agg(value_moments.alias("y"))
    )
    correlations = _pearson(
        join_lookup(output_moments, price_moments, ["timestamp"], "inner"),
        "country_code",
    )
    r = F.col("r")
    label = (
        F.when(r > STRONG_ABOVE, "strong")
        .when(r < WEAK_BELOW, "weak")
        .otherwise("moderate")
    )
    return correlations.filter(F.col("n_points") >= MIN_PAIRS).select(
        "country_code",
        "n_points",
        round_even(r, 3).alias("correlation"),
        round_even("x_mean", 2).alias("brent_mean"),
        round_even("y_mean", 1).alias("production_mean"),
        F.when(r.isNotNull(), label).alias("interpretation"),
    )


def _pearson(moments_df: DataFrame, key: str) -> DataFrame:
    """Compute the Pearson correlation per key from the moment structs ``x`` and ``y``.

    Each row represents all pairs of its underlying ``x`` and ``y`` values. Spark's numerically
    stable covariance does not support weights, so it runs on rows of equal weight and the few
    resulting strata are combined using the law of total covariance.
    """

    def stratum_stats(side: str) -> Column:
        mean = f"{side}.total / {side}.n"
        return F.expr(
            f"(avg({mean}) AS mean, var_pop({mean}) + avg({side}.squares / {side}.n) AS variance, "
            f"min({side}.low) AS low, max({side}.high) AS high) AS {side}"
        )

    def deviation_from_mean(side: str) -> Column:
        over_clause = f"OVER (PARTITION BY {key})"
        return F.expr(
            f"{side}.mean - sum(n * {side}.mean) {over_clause} / sum(n) {over_clause}"
        )

    both_vary = F.expr("min(x.low) < max(x.high) AND min(y.low) < max(y.high)")
    numerator = F.expr("sum(n * (covariance + dx * dy))")
    denominator = F.expr(
        "sqrt(sum(n * (x.variance + dx * dx)) * sum(n * (y.variance + dy * dy)))"
    )
    return (
        moments_df.groupBy(key, F.expr("x.n * y.n AS weight"))
        .agg(
            F.expr("sum(x.n * y.n) AS n"),
            F.expr("covar_pop(x.total / x.n, y.total / y.n) AS covariance"),
            stratum_stats("x"),
            stratum_stats("y"),
        )
        .withColumns({"dx": deviation_from_mean("x"), "dy": deviation_from_mean("y")})
        .groupBy(key)
        .agg(
            F.sum("n").alias("n_points"),
            F.when(both_vary, F.try_divide(numerator, denominator)).alias("r"),
            F.expr("sum(n * x.mean) / sum(n) AS x_mean"),
            F.expr("sum(n * y.mean) / sum(n) AS y_mean"),
        )
    )


def backfill_oil_price(telemetry: DataFrame, observations: DataFrame) -> DataFrame:
    """As-of join readings to Brent prices and backfill null or non-finite ``oil_price`` values."""
    prices = (
        get_brent_prices(observations)
        .groupBy("timestamp")
        .agg(F.max_by("value", recency_sort_key()).alias("value"))
    )
    readings = telemetry.select("row_id", "read_at", "oil_price")
    return join_as_of(readings, "read_at", "row_id", prices).select(
        "row_id",
        "read_at",
        F.col("quote.timestamp").alias("price_timestamp"),
        F.col("quote.value").alias("brent_price"),
        F.coalesce(finite_or_null("oil_price"), "quote.value").alias("oil_price"),
        (~is_finite("oil_price") & F.col("quote").isNotNull()).alias("is_backfilled"),
    )


def correlate_price_with_outages(
    telemetry: DataFrame,
    grids: DataFrame,
    observations: DataFrame,
    lags: Sequence[int] = (0, 3, 6, 12),
) -> DataFrame:
    """Correlate each country's monthly outage rate with Brent prices lagged by ``lags`` months."""
    monthly_counts = (
        telemetry.filter(is_labelled())
        .groupBy("grid_id", utc.month_start("read_at").alias("month"))
        .agg(
            F.count("*").alias("n_readings"), F.count_if(is_outage()).alias("n_outages")
        )
    )
    outage_rates = (
        with_country(monthly_counts, grids)
        .groupBy("country_code", "month")
        .agg((F.sum("n_outages") / F.sum("n_readings")).alias("rate"))
    )
    # Averaging identical prices can introduce floating-point error that looks like variance.
    is_constant = F.min("value") == F.max("value")
    lagged_prices = (
        get_brent_prices(observations)
        .groupBy(utc.month_start("timestamp").alias("priced_in"))
        .agg(
            F.when(is_constant, F.min("value")).otherwise(F.avg("value")).alias("price")
        )
        .withColumn("lag_months", F.explode(F.lit(list(lags))))
        .select(
            F.add_months("priced_in", "lag_months").alias("month"),
            "lag_months",
            "price",
        )
    )
    both_vary = (F.min("rate") < F.max("rate")) & (F.min("price") < F.max("price"))
    r = F.try_divide(
        F.covar_pop("rate", "price"), F.stddev_pop("rate") * F.stddev_pop("price")
    )
    return (
        join_lookup(outage_rates, lagged_prices, ["month"], "inner")
        .groupBy("country_code", "lag_months")
        .agg(
            F.count("*").alias("n_months"),
            F.avg("rate").alias("mean_outage_rate"),
            F.when(both_vary, r).alias("correlation"),
        )
        .filter(F.col("n_months") >= MIN_PAIRS)
    )
