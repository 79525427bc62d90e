"""K-means clustering of daily load shapes with deterministic initialisation.

Clusters are initialised by peak demand hour, so cluster IDs stay interpretable and no seed is
needed. MLlib's k-means does not accept an initial assignment, so each iteration is implemented as
one aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions import utc
from gridlens.operators.selection import filter_finite_metrics
from gridlens.schema import DEMAND
from gridlens.storage.scratch import materialize

HOURS = 24
SERIES_DAY_KEYS = ("country_code", "source", "day")


def daily_shapes(observations: DataFrame) -> DataFrame:
    """Return the hourly demand means per series and day, normalised by their daily average.

    Only days with positive demand in every hour are included.
    """
    hourly_means = (
        F.expr(f"avg(value) FILTER (WHERE hour = {hour})") for hour in range(HOURS)
    )
    return (
        filter_finite_metrics(observations, DEMAND)
        .filter(F.col("value") > 0)
        .withColumns({"day": utc.day("timestamp"), "hour": utc.hour("timestamp")})
        .groupBy(*SERIES_DAY_KEYS)
        .agg(F.array(*hourly_means).alias("hourly"))
        .withColumn(
            "average", F.aggregate("hourly", F.lit(0.0), lambda acc, x: acc + x) / HOURS
        )
        .filter(F.col("average").isNotNull())
        .select(
            *SERIES_DAY_KEYS,
            F.transform("hourly", lambda mw: mw / F.col("average")).alias("shape"),
        )
    )


def cluster_shapes(
    shapes_df: DataFrame, n_clusters: int = 4, max_rounds: int = 50
) -> DataFrame:
    """Assign each load shape to a cluster and compute its distance to the centroid."""
    shapes_df = materialize(shapes_df)
    peak_hour = F.array_position("shape", F.array_max("shape")) - 1
    mean_shape = F.array(*(F.expr(f"avg(shape[{hour}])") for hour in range(HOURS)))
    membership_checksum = F.bit_xor(F.xxhash64(*shapes_df.columns))

    def compute_centroids(
        assignment: Column,
    ) -> tuple[dict[int, list[float]], dict[int, int]]:
        """Return each cluster's centroid and membership checksum for the given assignment."""
        rows = (
            shapes_df.groupBy(assignment.alias("cluster"))
            .agg(mean_shape, membership_checksum)
            .collect()
        )
        centroids = {cluster_id: centroid for cluster_id, centroid, _ in sorted(rows)}
        return centroids, {cluster_id: checksum for cluster_id, _, checksum in rows}

    assignment = F.floor(peak_hour * n_clusters / HOURS).cast("int")
    centroids, checksums = compute_centroids(assignment)
    for _ in range(max_rounds if centroids else 0):
        assignment, prev_checksums = _nearest_centroid(centroids), checksums
        centroids, checksums = compute_centroids(assignment)
        if checksums == prev_checksums:
            break

    squared_distances = [
        F.when(F.col("cluster") == i, _squared_distance(centroid))
        for i, centroid in centroids.items()
    ]
    distance = F.sqrt(F.coalesce(*squared_distances, F.lit(None)))
    return (
        shapes_df.withColumn("cluster", assignment)
        .withColumn("distance", distance)
        .drop("shape")
    )


def _squared_distance(centroid: list[float]) -> Column:
    centroid_sql = ", ".join(f"{mean!r}D" for mean in centroid)
    squared_diffs_sql = (
        f"zip_with(shape, array({centroid_sql}), (a, b) -> (a - b) * (a - b))"
    )
    return F.expr(
        f"aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)"
    )


def _nearest_centroid(centroids: dict[int, list[float]]) -> Column:
    """Return the ID of the centroid nearest to ``shape``, breaking ties by lowest ID."""
    candidates = (
        F.struct(
            _squared_distance(centroid).alias("distance"),
            F.lit(cluster_id).alias("number"),
        )
        for cluster_id, centroid in centroids.items()
    )
    return F.array_min(F.array(*candidates))["number"]
