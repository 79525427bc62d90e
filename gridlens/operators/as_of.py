"""As-of join: match each row to the latest quote at or before its timestamp."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.operators.joins import join_lookup, union_by_name
from gridlens.operators.ordering import SEQ, SLICE, sort_into_slices, with_previous

# Use a daily lookup join up to this many quotes per day; denser series use a sort-based merge.
MAX_QUOTES_PER_DAY = 48


def join_as_of(
    df: DataFrame, time_col: str, row_id: str, quotes: DataFrame
) -> DataFrame:
    """Add ``quote``: the row of ``quotes`` with the latest ``timestamp`` at or before ``time_col``.

    ``quotes`` must have one row per timestamp. ``quote`` is null for rows before the first quote.
    """
    value_cols = [name for name in quotes.columns if name != "timestamp"]
    quotes = quotes.select(
        utc.day("timestamp").alias("_day"),
        F.struct("timestamp", *value_cols).alias("quote"),
    )
    max_per_day, last_day = (
        quotes.groupBy("_day").count().agg(F.max("count"), F.max("_day")).first()
    )
    if max_per_day is None:
        return df.withColumn("quote", F.lit(None).cast(quotes.schema["quote"].dataType))
    if max_per_day <= MAX_QUOTES_PER_DAY:
        return _join_as_of_by_day(df, time_col, quotes, last_day)
    return _join_as_of_sorted(df, time_col, row_id, quotes)


def _join_as_of_by_day(
    df: DataFrame, time_col: str, quotes: DataFrame, last_day: date
) -> DataFrame:
    """Join to a lookup table of the quotes in effect on each day, which avoids sorting ``df``."""
    # An unpartitioned window is safe here: there is only one row per day.
    day_window = Window.orderBy("_day")
    day_after_last = F.date_add(F.lit(last_day), 1)
    daily_quotes = (
        quotes.groupBy("_day")
        .agg(F.collect_list("quote").alias("quotes"), F.max("quote").alias("closing"))
        .select(
            F.col("_day").alias("since"),
            F.coalesce(
                F.date_sub(F.lead("_day").over(day_window), 1), day_after_last
            ).alias("until"),
            F.array_append("quotes", F.lag("closing").over(day_window)).alias("quotes"),
            "closing",
        )
    )
    has_new_quotes = F.col("_day") == F.col("since")
    effective_quotes = F.when(has_new_quotes, F.col("quotes")).otherwise(
        F.array("closing")
    )
    lookup_df = daily_quotes.withColumn(
        "_day", F.explode(F.sequence("since", "until"))
    ).select("_day", effective_quotes.alias("_quotes"))
    keyed_df = df.withColumn("_day", F.least(utc.day(time_col), day_after_last))
    candidate_quotes = F.filter(
        "_quotes", lambda quote: quote.timestamp <= F.col(time_col)
    )
    return (
        join_lookup(keyed_df, lookup_df, ["_day"])
        .withColumn("quote", F.array_max(candidate_quotes))
        .drop("_day", "_quotes")
    )


def _join_as_of_sorted(
    df: DataFrame, time_col: str, row_id: str, quotes: DataFrame
) -> DataFrame:
    """Union and sort the rows and quotes, then forward-fill the latest quote.

    Quotes have a null row ID, so they sort before rows with the same timestamp.
    """
    events = quotes.select(
        F.col("quote.timestamp").alias(time_col), F.col("quote").alias("_quote")
    )
    sorted_df = sort_into_slices(union_by_name(df, events), time_col, row_id)
    return (
        with_previous(sorted_df, [], "quote", F.col("_quote"))
        .filter(F.col("_quote").isNull())
        .drop("_quote", SEQ, SLICE)
    )
