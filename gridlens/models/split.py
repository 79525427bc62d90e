"""Exact, deterministic, stratified train/test split."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.joins import join_lookup

SEED = 42
TRAIN, TEST = "train", "test"
BUCKET_BITS = 16


def with_split(
    df: DataFrame, strata: Sequence[str], test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``split``, assigning the lowest ``row_id`` hashes in each stratum to the test set.

    Ranking a whole stratum would send it to a single task. Instead, a histogram of the hashes
    locates the bucket containing the train/test boundary. Only that bucket is ranked, and every row
    is compared with the resulting cutoff. The split is independent of row order and file layout.
    """
    row_hash = F.xxhash64(F.lit(seed), "row_id")
    hashed_df = df.withColumns(
        {
            "_ticket": F.struct(row_hash, "row_id"),
            "_bucket": F.shiftright(row_hash, 64 - BUCKET_BITS),
        }
    )
    stratum_window = Window.partitionBy(*strata)
    bucket_keys = [*strata, "_bucket"]
    n_test = F.floor(test_fraction * F.sum("count").over(stratum_window) + 0.5)
    n_preceding = F.sum("count").over(stratum_window.orderBy("_bucket")) - F.col(
        "count"
    )
    cutoff_buckets = (
        hashed_df.groupBy(*bucket_keys)
        .count()
        .withColumn("_places_left", n_test - n_preceding)
        .filter(F.col("_places_left").between(1, F.col("count")))
    )
    cutoffs = (
        join_lookup(
            hashed_df.select(*bucket_keys, "_ticket"),
            cutoff_buckets,
            bucket_keys,
            "inner",
        )
        .withColumn("_place", F.row_number().over(stratum_window.orderBy("_ticket")))
        .filter(F.col("_place") == F.col("_places_left"))
        .select(*strata, F.col("_ticket").alias("_cut"))
    )
    split = F.when(F.col("_ticket") <= F.col("_cut"), TEST).otherwise(TRAIN)
    return join_lookup(hashed_df, cutoffs, strata).select(
        *df.columns, split.alias("split")
    )


def part(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split (``TRAIN`` or ``TEST``)."""
    return df.filter(F.col("split") == split)
