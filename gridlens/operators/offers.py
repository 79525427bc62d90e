"""Schema enforcement and deduplication for candidate rows (``offers``) before they are stored."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.functions.numbers import nan_to_null
from gridlens.operators.joins import join_lookup, union_by_name
from gridlens.schema import (
    ARRIVAL_COLUMNS,
    KEY,
    OBSERVATION_COLUMNS,
    OBSERVATION_TYPES,
    PRECEDENCE,
    REQUIRED_COLUMNS,
)

MISSING_COLUMN_DEFAULTS = {"quality_flag": "ok"}
# Series-days are hashed into this many buckets, which bounds the broadcast in ``stored_near``.
SERIES_DAY_BUCKETS = 1 << 21


def cast_to_schema(df: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Select the ``keep`` columns, followed by the observation columns cast to their schema types.

    Missing columns are added. NaNs and values that cannot be cast become null.
    """
    input_types = dict(df.dtypes)

    def cast_column(name: str, dtype: str) -> Column:
        column = (
            F.col(name)
            if name in input_types
            else F.lit(MISSING_COLUMN_DEFAULTS.get(name))
        )
        if input_types.get(name) != dtype:
            column = (
                utc.parse_utc_timestamp(column)
                if dtype == "timestamp"
                else column.try_cast(dtype)
            )
        return (nan_to_null(column) if dtype == "double" else column).alias(name)

    return df.select(
        *keep, *(cast_column(name, dtype) for name, dtype in OBSERVATION_TYPES.items())
    )


def has_required_fields() -> Column:
    """Return a predicate that is true when all required columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS))


def conform(df: DataFrame, keep: Sequence[Column | str] = ()) -> DataFrame:
    """Cast rows to the observation schema and drop those missing a required field."""
    return cast_to_schema(df, keep).filter(has_required_fields())


def rejected(df: DataFrame) -> DataFrame:
    """Return rows missing a required field, with a ``reason`` listing all missing fields."""
    missing_fields = F.concat_ws(
        ", ", *(F.when(F.col(name).isNull(), name) for name in REQUIRED_COLUMNS)
    )
    return df.filter(~has_required_fields()).withColumn(
        "reason", F.concat(F.lit("missing "), missing_fields)
    )


def count_rejections(df: DataFrame) -> DataFrame:
    """Return one row counting the rows ``conform`` drops and the nulls in each required field."""
    return cast_to_schema(df).agg(
        F.count_if(~has_required_fields()).alias("rejected"),
        *(
            F.count_if(F.col(name).isNull()).alias(f"missing_{name}")
            for name in REQUIRED_COLUMNS
        ),
    )


def provenance_columns(
    batch_id: Column, arrival_id: Column, position: Column | None = None
) -> list[Column]:
    """Build the three provenance columns that record a candidate's batch and arrival order."""
    return [
        batch_id.cast("string").alias("lot"),
        arrival_id.cast("bigint").alias("arrival_id"),
        (F.lit(0) if position is None else position)
        .cast("bigint")
        .alias("arrival_position"),
    ]


def to_candidates(incoming: DataFrame) -> DataFrame:
    """Convert incoming rows to candidates, tagged by ``batch_id`` and sequenced by ``row_id``."""
    return cast_to_schema(
        incoming, provenance_columns(F.col("batch_id"), F.col("row_id"))
    )


def dedup_keep_first(
    df: DataFrame, order: Sequence[str] = ARRIVAL_COLUMNS, keys: Sequence[str] = KEY
) -> DataFrame:
    """Keep the entire first row per key, adding the key's input row count as ``n_offered``.

    Partial aggregation removes duplicates before the shuffle. The aggregate is sort-based and is
    only fast when the first column has high cardinality, so a key hash leads the grouping columns.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    return (
        df.withColumn("_key_hash", F.xxhash64(*keys))
        .groupBy("_key_hash", *keys)
        .agg(
            F.min(F.struct(*order, *other_cols)).alias("first"),
            F.count("*").alias("n_offered"),
        )
        .select(*keys, "first.*", "n_offered")
    )


def stored_near(stored: DataFrame, offers: DataFrame) -> DataFrame:
    """Prefilter stored rows to a superset of those sharing a key with a candidate.

    The store is not shuffled. A load touches only a few series and days, so this prunes most of a
    large store before the exact key comparison.
    """
    return _join_on_series_day(stored, offers, "left_semi")


def get_unaffected_rows(stored: DataFrame, offers: DataFrame) -> DataFrame:
    """Return the stored rows excluded by ``stored_near``. None shares a key with a candidate."""
    return _join_on_series_day(stored, offers, "left_anti")


def _join_on_series_day(stored: DataFrame, offers: DataFrame, how: str) -> DataFrame:
    series_day_hash = F.xxhash64(
        "country_code", "metric", "source", utc.day("timestamp")
    )
    bucket = F.pmod(series_day_hash, F.lit(SERIES_DAY_BUCKETS))
    affected_buckets = offers.select(bucket.alias("_touched")).distinct()
    return stored.join(F.broadcast(affected_buckets), bucket == F.col("_touched"), how)


def first_new(offers: DataFrame, near: DataFrame) -> DataFrame:
    """Return the first candidate for each key absent from ``near``, the prefiltered stored rows.

    Stored keys are unioned in with null arrival columns, which sort before every candidate, so one
    shuffle deduplicates both within the load and against the store. If the candidates have a
    ``PRECEDENCE`` column, the row with the lowest value is kept regardless of arrival order.
    """
    order = [name for name in (PRECEDENCE, *ARRIVAL_COLUMNS) if name in offers.columns]
    deduped = dedup_keep_first(union_by_name(offers, near.select(*KEY)), order)
    new_candidates = deduped.filter(F.col("arrival_position").isNotNull())
    return new_candidates.select(*offers.columns).drop(PRECEDENCE)


def dedup_batches(incoming: DataFrame) -> DataFrame:
    """Deduplicate within each batch, keeping the first valid row per key."""
    valid_df = conform(incoming, keep=["batch_id", "row_id"])
    deduped = dedup_keep_first(valid_df, order=["row_id"], keys=["batch_id", *KEY])
    return deduped.select("batch_id", "row_id", *OBSERVATION_COLUMNS, "n_offered")


def new_rows(
    incoming: DataFrame, read_stored: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return all valid incoming rows whose key is not already stored, including duplicates.

    ``read_stored`` takes the valid rows and returns the stored rows to compare them against.
    """
    id_cols = ["row_id", "batch_id"]
    valid_df = conform(incoming, keep=id_cols).select(*id_cols, *KEY, "value")
    return join_lookup(
        valid_df, read_stored(valid_df).select(*KEY).distinct(), KEY, "left_anti"
    )
