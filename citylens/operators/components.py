"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number
of iterations grows with the logarithm of a component's size, not with its diameter, and the
number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.operators.skew import join_lookup
from citylens.session import materialise


def _with_min_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    """Add ``lowest``: the smallest neighbour of the node in ``node_col``, or the node itself if none is smaller."""
    min_neighbours = edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )
    return join_lookup(edges, min_neighbours, [node_col], "left").withColumn(
        "lowest", F.coalesce("lowest", node_col)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return _with_min_neighbour(edges, "low").select(
        "high", F.col("lowest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        _with_min_neighbour(edges, "high")
        .select(new_high.alias("high"), F.col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return nodes.filter("points = 1 AND degree > 1").isEmpty()


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the smallest node reachable from it.

    The smallest node of each component is omitted from the result.
    """
    oriented = input_edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges = materialise(oriented.filter("high <> low").distinct())
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
