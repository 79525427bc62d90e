"""Upserts and reporting for revised values, which the first-write-wins store ignores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.numbers import is_finite, nan_to_null
from gridlens.operators.joins import join_lookup, union_by_name
from gridlens.operators.offers import conform, get_unaffected_rows, stored_near
from gridlens.schema import KEY, OBSERVATION_COLUMNS

ATTRIBUTE_COLUMNS = ("country_name", "region", "unit", "quality_flag")


def merge_revisions(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the latest finite incoming values into ``target``, returning one row per key.

    ``action`` is ``insert``, ``update`` or null for an unchanged row. ``old_value`` holds the
    replaced value and ``row_id`` identifies the incoming row that caused the change.

    ``target`` is either stored observations, deduplicated by keeping the lowest ``id`` per key, or
    a previous result of this function. A previous result has unique keys, so only the rows that
    may match an incoming row are shuffled.
    """
    updates = conform(incoming, keep=["row_id"]).filter(is_finite("value"))
    if "id" in target.columns:
        return _merge(target, updates)
    unaffected = get_unaffected_rows(target, updates).select(*OBSERVATION_COLUMNS)
    return union_by_name(
        _merge(stored_near(target, updates).withColumn("id", F.lit(0)), updates),
        unaffected,
    )


def _merge(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert with a union and one aggregation, which takes one shuffle and avoids join skew."""
    target_rows = target.select(
        *KEY, F.struct("id", "value", *ATTRIBUTE_COLUMNS).alias("held")
    )
    update_rows = updates.select(
        *KEY, F.struct("row_id", "value", *ATTRIBUTE_COLUMNS).alias("offer")
    )
    is_changed = F.col("offer").isNotNull() & ~F.col("held.value").eqNullSafe(
        F.col("offer.value")
    )
    action = F.when(F.col("held").isNull(), "insert").when(is_changed, "update")
    merged = (
        union_by_name(target_rows, update_rows)
        .groupBy(*KEY)
        .agg(F.min("held").alias("held"), F.max("offer").alias("offer"))
        .withColumns({"action": action, "offer": F.when(is_changed, F.col("offer"))})
    )
    update_columns = ("value", *ATTRIBUTE_COLUMNS)
    update_exprs = {
        name: F.coalesce(f"offer.{name}", f"held.{name}") for name in update_columns
    }
    return merged.withColumns(update_exprs).select(
        *OBSERVATION_COLUMNS,
        "action",
        F.when(F.col("action").isNotNull(), F.col("held.value")).alias("old_value"),
        "offer.row_id",
    )


def lost_revisions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Summarize finite incoming values that differ from the retained one, by country and metric."""
    updates = conform(incoming, keep=["row_id"]).select("row_id", *KEY, "value")
    stored_values = stored_near(stored, updates).select(
        *KEY, F.lit(False).alias("is_offer"), "id", nan_to_null("value").alias("value")
    )
    incoming_values = updates.select(*KEY, F.lit(True), "row_id", "value")
    retained_values = (
        stored_values.union(incoming_values)
        .groupBy(*KEY)
        .agg(
            F.min_by("value", F.struct("is_offer", "id")).alias("kept"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1)
        .drop("n")
    )
    per_key = (
        join_lookup(updates.filter(is_finite("value")), retained_values, KEY, "inner")
        .filter(~F.col("kept").eqNullSafe(F.col("value")))
        .distinct()
        .groupBy(*KEY)
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("kept").isNull()).alias("n_over_null"),
            F.max(F.abs(F.col("value") - F.col("kept"))).alias("change"),
        )
    )
    return per_key.groupBy("country_code", "metric").agg(
        F.sum("n").alias("n_revisions"),
        F.count("*").alias("n_keys"),
        F.sum("n_over_null").alias("n_over_null"),
        F.max("change").alias("max_abs_change"),
    )
