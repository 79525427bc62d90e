"""Threshold crossings: for selected rows of a series, find the next value at or above a target."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from gridlens.functions.tasks import register_pickle_by_value
from gridlens.operators.joins import join_lookup, union_by_name
from gridlens.operators.ordering import SEQ, SLICE
from gridlens.storage.scratch import materialize

register_pickle_by_value(__name__)


def find_first_crossings(
    series_df: DataFrame, targets_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows with a ``target``, adding ``reached_at``: the next time ``value`` reaches it.

    ``series_df`` comes from ``sort_into_slices``; ``targets_df`` holds the same rows with a
    nullable ``target``. Each target's own slice is searched first. If there is no match, the
    per-slice maxima determine which later slice to search, so no task processes more than one slice
    or one list of maxima.
    """
    slice_keys = [*keys, SLICE]
    has_targets = F.count("target").over(Window.partitionBy(*slice_keys)) > 0
    target_slices = (
        targets_df.withColumn("_wanted", has_targets).where("_wanted").drop("_wanted")
    )
    local_results = materialize(_search(target_slices, slice_keys, SEQ, "timestamp"))

    slice_maxima = (
        series_df.groupBy(*slice_keys)
        .agg(F.max("value").alias("value"))
        .withColumn("_slices", F.count("*").over(Window.partitionBy(*keys)))
        .where(F.col("_slices") > 1)
        .drop("_slices")
    )
    unmatched_df = local_results.where(F.col("found").isNull()).select(
        *slice_keys, F.col(SEQ).alias("_asker"), "target"
    )
    pending_df = join_lookup(
        unmatched_df, slice_maxima.select(*keys).distinct(), keys, "left_semi"
    )
    if pending_df.isEmpty():
        return local_results.withColumnRenamed("found", "reached_at").drop(SEQ, SLICE)

    routed_df = materialize(
        _search(union_by_name(slice_maxima, pending_df), keys, SLICE, SLICE)
        .where(F.col("found").isNotNull())
        .select(
            *keys, F.col("found").alias(SLICE), F.lit(-1).alias(SEQ), "_asker", "target"
        )
    )
    later_slices = join_lookup(
        series_df, routed_df.select(*slice_keys).distinct(), slice_keys, "left_semi"
    )
    later_results = _search(
        union_by_name(later_slices, routed_df), slice_keys, SEQ, "timestamp"
    )
    matches = later_results.select(
        F.col("_asker").alias(SEQ), F.col("found").alias("found_later")
    )
    return (
        local_results.join(matches, SEQ, "left")
        .withColumn("reached_at", F.coalesce("found", "found_later"))
        .drop(SEQ, SLICE, "found", "found_later")
    )


def _search(
    df: DataFrame, group_cols: Sequence[str], order_col: str, result_col: str
) -> DataFrame:
    """Return rows with a target, adding ``found``: ``result_col`` of the next row to reach it."""
    fields = [StructField(field.name, field.dataType) for field in df.schema]
    schema = StructType([*fields, StructField("found", df.schema[result_col].dataType)])
    # Timestamps are passed in the session time zone but must be returned in UTC.
    arrow_schema = to_arrow_schema(schema)

    def search_group(table: pa.Table) -> pa.Table:
        queries = table.filter(table["target"].is_valid())
        series = table.filter(table["value"].is_valid()).sort_by(order_col)
        starts = np.searchsorted(
            series[order_col].to_numpy(), queries[order_col].to_numpy(), side="right"
        )
        indices = find_first_at_least(
            series["value"].to_numpy(), starts, queries["target"].to_numpy()
        )
        matches = series[result_col].take(
            pa.array(indices, mask=indices == len(series))
        )
        return queries.append_column("found", matches).cast(arrow_schema)

    return df.groupBy(*group_cols).applyInArrow(search_group, schema)


def find_first_at_least(
    values: np.ndarray, starts: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the first index at or after each start with value >= target, else ``len(values)``.

    The searches are vectorized over a max segment tree. They skip blocks whose maximum is below the
    target, first in increasing block size and then in decreasing block size.
    """
    padding = (1 << len(values).bit_length()) - len(values)
    max_tree = [np.append(values, np.full(padding, np.inf))]
    while len(max_tree[-1]) > 1:
        max_tree.append(max_tree[-1].reshape(-1, 2).max(axis=1))
    indices = starts.astype(np.int64)
    for level, maxima in enumerate(max_tree):
        size = 1 << level
        indices += size * (
            (indices % (2 * size) == size) & (maxima[indices >> level] < targets)
        )
    for level, maxima in reversed(list(enumerate(max_tree))):
        size = 1 << level
        indices += size * ((indices % size == 0) & (maxima[indices >> level] < targets))
    return indices
