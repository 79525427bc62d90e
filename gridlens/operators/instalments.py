"""Split a DataFrame into consecutive batches by its arrival-order column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_into_batches(
    df: DataFrame, arrival_col: str, max_batches: int
) -> dict[str, DataFrame]:
    """Return up to ``max_batches`` batches in arrival order, keyed by a ``<low>_to_<high>`` label.

    Labels are deterministic for a given input, so a restarted job can identify completed batches.
    """
    if max_batches < 1:
        raise ValueError("A table cannot be cut into fewer than one part.")
    min_id, max_id = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_id is None:
        return {}
    stride = (max_id - min_id) // max_batches + 1
    ranges = [
        (low, min(low + stride - 1, max_id))
        for low in range(min_id, max_id + 1, stride)
    ]
    arrival_id = F.col(arrival_col)
    return {
        f"{low}_to_{high}": df.filter(arrival_id.between(low, high))
        for low, high in ranges
    }


def parse_last_arrival(label: str) -> int:
    """Parse the inclusive upper bound from a batch label."""
    return int(label.rpartition("_to_")[2])
