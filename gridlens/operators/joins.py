"""Skew-aware joins, with union and repartitioning helpers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.storage.scratch import materialize

# A key is hot if its row count exceeds 1 / SLOTS_PER_TASK of the average rows per task.
SLOTS_PER_TASK = 4
# Sample fraction for hot key detection. Keys sampled fewer than MIN_SIGHTINGS times may be noise.
HOT_KEY_SAMPLE = 0.02
MIN_SIGHTINGS = 3
# Inputs below this size per core are read by too few tasks to keep every core busy.
SMALL_SCAN_BYTES = 4 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: measured for files, pessimistic for derived plans."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Large and streaming inputs are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimate_size_bytes(df) >= parallelism * SMALL_SCAN_BYTES:
        return df
    return df.repartition(parallelism)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a fact table to a lookup table with few rows per key, using null-safe equality.

    Spark broadcasts a lookup within ``spark.sql.autoBroadcastJoinThreshold``, so the facts are not
    shuffled. A lookup estimated to be larger is materialized to measure its actual size. If it is
    still too large, the facts' hot keys are salted and only their lookup rows are replicated.
    """
    lookup_keys = [f"_lookup_{key}" for key in keys]
    lookup = lookup.withColumnsRenamed(dict(zip(keys, lookup_keys)))
    join_conditions = [
        F.col(key).eqNullSafe(F.col(lookup_key))
        for key, lookup_key in zip(keys, lookup_keys)
    ]
    if not _can_broadcast(lookup):
        lookup = materialize(lookup)
        if not _can_broadcast(lookup):
            facts, lookup = _salt_hot_keys(facts, keys, lookup, lookup_keys)
            join_conditions.append(F.col("_salt") == F.col("_lookup_salt"))
    return facts.join(lookup, join_conditions, how).drop(
        *lookup_keys, "_salt", "_lookup_salt"
    )


def _can_broadcast(df: DataFrame) -> bool:
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def _salt_hot_keys(
    facts: DataFrame, keys: Sequence[str], lookup: DataFrame, lookup_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    hot_keys = _find_hot_keys(facts, keys)

    def salt_count(columns: Sequence[str]) -> Column:
        key_hash = F.xxhash64(*columns)
        return F.coalesce(
            *(F.when(key_hash.isin(hashes), n) for n, hashes in hot_keys), F.lit(1)
        )

    # The input partition ID spreads exact duplicates and, unlike rand(), is stable across retries.
    hashable_cols = [
        name
        for name, dtype in facts.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_hash = F.xxhash64(*hashable_cols, F.spark_partition_id())
    return (
        facts.withColumn("_salt", F.pmod(row_hash, salt_count(keys)).cast("int")),
        lookup.withColumn(
            "_lookup_salt", F.explode(F.sequence(F.lit(0), salt_count(lookup_keys) - 1))
        ),
    )


def _find_hot_keys(
    facts: DataFrame, keys: Sequence[str]
) -> list[tuple[int, list[int]]]:
    """Return hot key hashes grouped by required salt count, rounded up to a power of two.

    A hot key holds more than ``1 / num_slots`` of the sampled rows, so at most ``num_slots`` hashes
    are collected to the driver.
    """
    num_slots = SLOTS_PER_TASK * int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample = facts.select(F.xxhash64(*keys).alias("key")).sample(HOT_KEY_SAMPLE, seed=0)
    key_counts = sample.groupBy("key").count()
    skew_factor = F.col("count") * num_slots / key_counts.agg(F.sum("count")).scalar()
    return (
        key_counts.filter(F.col("count") >= MIN_SIGHTINGS)
        .select("key", F.pow(2, F.ceil(F.log2(skew_factor))).cast("int").alias("salts"))
        .filter(F.col("salts") > 1)
        .groupBy("salts")
        .agg(F.collect_list("key"))
        .collect()
    )
