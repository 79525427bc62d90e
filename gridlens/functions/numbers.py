"""Column expressions for numeric values that may be null, NaN, infinite or stored as strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def as_column(value: Column | str) -> Column:
    """Return a Column given either a Column or a column name."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for finite values and false for null, NaN and infinity."""
    value = as_column(value)
    return value.isNotNull() & (F.abs(value) < math.inf)


def all_finite(*values: Column | str) -> Column:
    """Return true if all values are finite."""
    condition = F.lit(True)
    for value in values:
        condition &= is_finite(value)
    return condition


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), as_column(value))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def parse_number(text: Column | str) -> Column:
    """Parse a finite number in decimal or scientific notation, returning null otherwise."""
    text = as_column(text)
    return F.when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def round_even(value: Column | str, decimals: int) -> Column:
    """Round as NumPy does: scale, round half to even, then scale back.

    Spark's ``round`` and ``bround`` use a double's decimal representation and differ near ties.
    """
    scale = 10.0**decimals
    return F.rint(as_column(value) * scale) / scale


def per_mille(count: Column, total: Column) -> Column:
    """Return ``count / total`` in thousandths, rounded half to even; null if ``total`` is zero."""
    return F.rint(F.try_divide(1000.0 * count, total))


def divide_if_positive(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise null."""
    denominator = nan_to_null(denominator)
    return F.when(denominator > 0, F.try_divide(numerator, denominator))
