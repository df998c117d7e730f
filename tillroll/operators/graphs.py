"""Distributed connected components, and a join that handles skew from high-degree nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillroll.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node (``member``) with its component's minimum id. ``edges`` must be distinct, ``low`` < ``high``.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond",
    2014). Each iteration halves the length of a chain and never increases the edge count. Neighbours are aggregated
    to their minimum and joined back, never collected, so even a high-degree node's edges are spread over many tasks.
    """
    edges = materialize(edges, "links")
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    roots = edges.selectExpr("low AS member", "low AS group_id").distinct()
    return edges.selectExpr("high AS member", "low AS group_id").union(roots)


def with_summary(df: DataFrame, key: str, summaries: DataFrame) -> DataFrame:
    """Left join ``df`` to per-key ``summaries``, whose first column is the join key.

    A plain join would reuse the aggregate's partitioning, preventing Spark from splitting a skewed key across
    tasks. The null-safe comparison forces separate shuffles for the join, which Spark can split.
    """
    lookup = summaries.withColumnRenamed(summaries.columns[0], "summarized")
    return df.join(lookup, expr(f"{key} <=> summarized"), "left").drop("summarized")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return with_summary(edges, "low", _min_neighbours(edges)).selectExpr(
        "coalesce(least, low) AS low", "high"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = with_summary(edges, "high", _min_neighbours(edges))
    return (
        joined.selectExpr("least", "IF(low = least, high, low)")
        .toDF("low", "high")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star: a node with a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr(
        "stack(2, low, false, high, true) AS (node, has_lower)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(has_lower) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
