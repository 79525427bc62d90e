"""Column expressions for selecting the latest observation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlens.functions.numbers import nan_to_null


def recency_sort_key() -> Column:
    """Return a key that sorts observations by timestamp, then source (nulls first), then id."""
    return F.struct("timestamp", "source", "id")


def latest(name: str, metric: str | None = None) -> Column:
    """Aggregate a column to its latest non-null value, optionally filtered to one metric.

    Columns are resolved independently, so a newer row with a null value still supplies the latest
    name.
    """
    column = nan_to_null(name) if name == "value" else F.col(name)
    is_eligible = column.isNotNull()
    if metric is not None:
        is_eligible &= F.col("metric") == metric
    return F.max_by(column, F.when(is_eligible, recency_sort_key())).alias(name)
