"""Data quality and freshness checks for stored observations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.functions.numbers import finite_or_null, is_finite
from gridlens.operators.joins import join_lookup, union_by_name
from gridlens.operators.ordering import sort_into_slices, with_prior_max
from gridlens.schema import ACCESS, KEY, PER_CAPITA, RENEWABLES
from gridlens.storage.scratch import materialize

VALID_CODE_PATTERN = r"\A[A-Z0-9-]+\z"
PERCENTAGE_METRICS = (
    ACCESS,
    RENEWABLES,
    "access_to_electricity",
    "electricity_share_renewables",
)
# Maps World Bank metric names to their Our World in Data equivalents.
EQUIVALENT_METRICS = {
    ACCESS: "access_to_electricity",
    PER_CAPITA: "per_capita_electricity",
    RENEWABLES: "electricity_share_renewables",
}
FEED_KEYS = ("source", "metric")
SERIES_KEYS = (*FEED_KEYS, "country_code")
LOAD_KEYS = (*SERIES_KEYS, "created_at")


def audit_store(observations: DataFrame) -> DataFrame:
    """Validate codes, values, units and keys, returning one row per observation and failed rule."""
    modal_units = (
        observations.filter(F.col("unit").isNotNull())
        .groupBy("metric", "unit")
        .count()
        .groupBy("metric")
        .agg(F.min_by("unit", F.struct(-F.col("count"), "unit")).alias("usual_unit"))
    )
    duplicate_keys = (
        observations.groupBy(*KEY)
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    violations = {
        "bad_code": ~F.col("country_code").rlike(VALID_CODE_PATTERN),
        "missing_value": ~is_finite("value"),
        "negative_value": (finite_or_null("value") < 0)
        & ~F.col("metric").contains("price"),
        "over_100": (finite_or_null("value") > 100)
        & F.col("metric").isin(*PERCENTAGE_METRICS),
        "odd_unit": F.col("unit").isNull() | (F.col("unit") != F.col("usual_unit")),
        "repeated_key": F.col("id") > F.col("first_id"),
    }
    issues = F.array(
        *(F.when(condition, name) for name, condition in violations.items())
    )
    df = observations.select("id", *KEY, "value", "unit")
    with_units = join_lookup(df, modal_units, ["metric"])
    return (
        join_lookup(with_units, duplicate_keys, KEY)
        .select(
            "id", F.explode(issues).alias("issue"), "country_code", "metric", "source"
        )
        .filter(F.col("issue").isNotNull())
    )


def reconcile_sources(observations: DataFrame) -> DataFrame:
    """Compare World Bank and Our World in Data values for the same indicator."""
    metric, source = F.col("metric"), F.col("source")
    is_worldbank = (source == "worldbank") & metric.isin(*EQUIVALENT_METRICS)
    is_owid = (source == "owid") & metric.isin(*EQUIVALENT_METRICS.values())
    renamed = (
        F.when(metric == owid_name, wb_name)
        for wb_name, owid_name in EQUIVALENT_METRICS.items()
    )
    indicator = F.coalesce(*renamed, metric)
    status = (
        F.when(F.col("owid_value").isNull(), "only_worldbank")
        .when(F.col("worldbank_value").isNull(), "only_owid")
        .otherwise("both")
    )
    return (
        observations.filter((is_worldbank | is_owid) & is_finite("value"))
        .groupBy(indicator.alias("indicator"), "country_code", "timestamp")
        .agg(
            F.min_by("value", F.when(is_worldbank, F.col("id"))).alias(
                "worldbank_value"
            ),
            F.min_by("value", F.when(is_owid, F.col("id"))).alias("owid_value"),
        )
        .withColumn("difference", F.col("owid_value") - F.col("worldbank_value"))
        .withColumn("status", status)
    )


def feed_freshness(observations: DataFrame) -> DataFrame:
    """Compute freshness, ingestion lag and out-of-order row counts per source and metric.

    A row is out of order if it is older than its series' high watermark (``frontier``): the latest
    timestamp in any earlier batch. Only batch summaries are sorted, not individual rows, and most
    batches fall entirely before or after their watermark.
    """
    batch_stats = observations.groupBy(*LOAD_KEYS).agg(
        F.count("*").alias("n"),
        F.min("timestamp").alias("oldest"),
        F.max("timestamp").alias("newest"),
    )
    batches = sort_into_slices(batch_stats, *LOAD_KEYS)
    watermark = F.col("frontier")
    max_timestamp = F.col("newest")
    late_batches = materialize(
        with_prior_max(batches, SERIES_KEYS, "frontier", max_timestamp).filter(
            F.col("oldest") < watermark
        )
    )
    partly_late = late_batches.filter(max_timestamp >= watermark).select(
        *LOAD_KEYS, "frontier"
    )
    late_rows = (
        join_lookup(
            observations.select(*LOAD_KEYS, "timestamp"),
            partly_late,
            LOAD_KEYS,
            "inner",
        )
        .filter(F.col("timestamp") < watermark)
        .select(*FEED_KEYS, F.lit(1).alias("n"))
        .union(late_batches.filter(max_timestamp < watermark).select(*FEED_KEYS, "n"))
    )
    coverage = batches.groupBy(*FEED_KEYS).agg(
        F.sum("n").alias("n_rows"),
        F.count_distinct("country_code").alias("n_countries"),
        F.max(max_timestamp).alias("newest_timestamp"),
        F.max("created_at").alias("last_loaded_at"),
    )
    late_counts = late_rows.groupBy(*FEED_KEYS).agg(F.sum("n").alias("n_out_of_order"))
    # Each input has one row per feed and its own columns; unlike a join, grouping is null-safe.
    feed_stats = union_by_name(coverage, _median_load_lags(observations), late_counts)
    agg_exprs = [
        F.max(name).alias(name) for name in feed_stats.columns if name not in FEED_KEYS
    ]
    return feed_stats.groupBy(*FEED_KEYS).agg(*agg_exprs).fillna({"n_out_of_order": 0})


def _median_load_lags(observations: DataFrame) -> DataFrame:
    """Compute each feed's exact lower median and maximum lag from a histogram of whole hours."""
    lag = F.floor(utc.hours_between("timestamp", "created_at"))
    window = Window.partitionBy(*FEED_KEYS)
    reaches_median = 2 * F.sum("count").over(window.orderBy("lag")) >= F.sum(
        "count"
    ).over(window)
    return (
        observations.groupBy(*FEED_KEYS, lag.alias("lag"))
        .count()
        .withColumn("upper_lag", F.when(reaches_median, F.col("lag")))
        .groupBy(*FEED_KEYS)
        .agg(
            F.min("upper_lag").alias("median_lag_hours"),
            F.max("lag").alias("max_lag_hours"),
        )
    )
