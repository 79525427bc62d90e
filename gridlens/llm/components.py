"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.operators.joins import join_lookup
from gridlens.storage.scratch import materialize, scratch_scope


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node connected to a smaller node.

    ``edges`` is a two-column edge list, and a component's id is its smallest node. Each iteration
    sets a node's parent to its smallest neighbour and relabels edge endpoints with their parents,
    doubling the distance covered (Liu and Tarjan, 2019). The edge count never grows, and
    high-degree nodes are salted to handle skew.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = edges.filter(F.col("high") != F.col("low"))
    with scratch_scope():
        while True:
            parents = materialize(
                edges.groupBy("high").agg(F.min("low").alias("parent"))
            )
            edges = materialize(_relabel_edges(edges, parents))
            if not edges.agg(F.bool_or("moved")).first()[0]:
                return materialize(
                    parents.toDF("node", "component"), outlive_scope=True
                )


def _relabel_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Relabel edge endpoints with their parents. Duplicate edges are kept to avoid a shuffle."""
    edges = join_lookup(edges, parents.toDF("high", "above_high"), ["high"], "inner")
    edges = join_lookup(edges, parents.toDF("low", "above_low"), ["low"])
    is_parent_edge = F.col("low") == F.col("above_high")
    src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("above_high"))
    dst = F.coalesce("above_low", "low")
    return edges.filter(src != dst).select(
        F.greatest(src, dst).alias("high"),
        F.least(src, dst).alias("low"),
        (~is_parent_edge | F.col("above_low").isNotNull()).alias("moved"),
    )
