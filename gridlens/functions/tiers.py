"""Electricity access and energy transition tiers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlens.functions.numbers import as_column

# Percentage tiers as (exclusive lower bound, inclusive upper bound, label).
ACCESS_TIERS = (
    (0, 30, "Critique (<30%)"),
    (30, 60, "Faible (30-60%)"),
    (60, 85, "Moyen (60-85%)"),
    (85, 100, "Bon (>85%)"),
)
TRANSITION_TIERS = (
    (0, 10, "Fossile dominant"),
    (10, 30, "Début transition"),
    (30, 60, "Transition avancée"),
    (60, 100, "Leader renouvelable"),
)


def tier(value: Column | str, tiers: Sequence[tuple[float, float, str]]) -> Column:
    """Return the label of the tier containing the value, or null if no tier matches."""
    value = as_column(value)
    return F.coalesce(
        *(F.when((value > low) & (value <= high), name) for low, high, name in tiers)
    )
