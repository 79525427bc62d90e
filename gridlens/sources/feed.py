"""The common output schema of all feeds: observation columns, provenance and a status per item.

To add a custom feed, define a ``Feed`` and pass it to a load:

    meters = Feed("meters", rows, {"timestamp": "read_at", "country_code": "area",
                                   "metric": F.lit("demand_mw"), "value": "kw / 1000"})
    loads.ingest_all(spark, data_dir, extra_feeds=[meters])
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.operators.offers import cast_to_schema, provenance_columns
from gridlens.schema import ARRIVAL_COLUMNS, OBSERVATION_COLUMNS, REQUIRED_COLUMNS

# An item is accepted (sent to the store), skipped (valid but not requested) or dropped (invalid).
# A body that cannot be parsed produces a single unreadable row.
ACCEPTED = "offered"
SKIPPED = "skipped"
DROPPED = "dropped"
UNREADABLE = "unreadable"
AUDIT_COLUMNS = ("status", "n_items", "lot", *ARRIVAL_COLUMNS)


@dataclass(frozen=True)
class Feed:
    """A named input and its mapping to the observation schema.

    ``mapping`` defines observation columns as columns or SQL expressions over ``rows``, or is a
    function from ``rows`` to a DataFrame with those columns. If omitted, ``rows`` must have them.
    A mapping function that filters out items and needs them counted should end with ``to_feed``.
    """

    name: str
    rows: DataFrame
    mapping: Mapping[str, Column | str] | Callable[[DataFrame], DataFrame] | None = None
    # Integer column giving the arrival order of rows with the same key. If omitted, they are
    # ranked by their other columns.
    arrival: str | None = None
    # One row per download, if the feed has any to count.
    downloads: DataFrame | None = None

    def items(self) -> DataFrame:
        """Return the mapped rows, cast to the observation schema, with this feed's audit columns.

        A value of the wrong type becomes null, so the store rejects the row if it is required.
        ``source`` defaults to the feed name. Raises ``ValueError`` if a required column is missing.
        """
        mapped = self._mapped()
        if missing_columns := [
            name for name in REQUIRED_COLUMNS if name not in mapped.columns
        ]:
            raise ValueError(
                f"The feed {self.name} gives no {' or '.join(missing_columns)}."
            )
        if "source" not in mapped.columns:
            mapped = mapped.withColumn("source", F.lit(self.name))
        if set(AUDIT_COLUMNS) <= set(mapped.columns):
            status_columns = ("status", "n_items")
            arrival_order = map(F.col, ARRIVAL_COLUMNS)
        else:
            status_columns = (
                F.lit(ACCEPTED).alias("status"),
                F.lit(1).alias("n_items"),
            )
            arrival_order = [F.col(self.arrival) if self.arrival else F.lit(0)]
        return cast_to_schema(
            mapped,
            [*status_columns, *provenance_columns(F.lit(self.name), *arrival_order)],
        )

    def _mapped(self) -> DataFrame:
        if callable(self.mapping):
            return self.mapping(self.rows)
        column_mapping = self.mapping or {}
        if unknown_columns := sorted(set(column_mapping) - set(OBSERVATION_COLUMNS)):
            raise ValueError(
                f"The feed {self.name} maps to unknown columns: {unknown_columns}."
            )
        return self.rows.withColumns(
            {
                name: F.expr(expr) if isinstance(expr, str) else expr
                for name, expr in column_mapping.items()
            }
        )


def to_feed(
    items: DataFrame,
    source: str,
    usable: Column,
    wanted: Column,
    **fields: Column | str,
) -> DataFrame:
    """Convert items with ``payload_id``, ``position`` and ``readable`` columns to the feed schema.

    ``fields`` defines each observation column as an expression or a constant. Excluded items may
    be aggregated into one row, with their count in ``n_items``.
    """
    fields = {"source": source, "quality_flag": "ok"} | fields
    status = (
        F.when(~F.col("readable"), UNREADABLE)
        .when(usable, F.when(wanted, ACCEPTED).otherwise(SKIPPED))
        .otherwise(DROPPED)
    )
    return items.select(
        status.alias("status"),
        "n_items" if "n_items" in items.columns else F.lit(1).alias("n_items"),
        *provenance_columns(F.lit(source), F.col("payload_id"), F.col("position")),
        *(F.lit(fields[name]).alias(name) for name in OBSERVATION_COLUMNS),
    )


def get_accepted_items(feed: DataFrame) -> DataFrame:
    """Return the feed items to send to the store."""
    return feed.filter(F.col("status") == ACCEPTED).drop("status", "n_items")


def observations(feed: DataFrame) -> DataFrame:
    """Return accepted items as observations with their ``payload_id``, without deduplicating."""
    return get_accepted_items(feed).select(
        F.col("arrival_id").alias("payload_id"), *OBSERVATION_COLUMNS
    )


def translate(
    code: Column, lookup: Mapping[str, tuple[str, str]]
) -> tuple[Column, Column]:
    """Look up a code's pair of values in a small static mapping. Unknown codes return nulls."""
    lookup_map = F.map_from_arrays(
        F.lit(list(lookup)), F.lit([list(pair) for pair in lookup.values()])
    )
    matched_pair = F.try_element_at(lookup_map, code)
    return matched_pair[0], matched_pair[1]
