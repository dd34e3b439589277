"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is polylogarithmic in the path length, and the number of edges never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.lookup import join_salted
from tickloom.session import IterationCheckpointer


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the smallest node in its ``component``, ignoring self-loops."""
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    checkpointer = IterationCheckpointer("edges")
    edges = checkpointer.advance(edges.filter(F.col("high") != F.col("low")))
    while not _is_star_forest(edges):
        edges = checkpointer.advance(
            _small_star(checkpointer.advance(_large_star(edges)))
        )
    return edges.union(edges.select("low", "low").distinct()).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(edges, "low")
        .select("high", F.col("least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return (
        _with_min_neighbour(edges, "high")
        .select(node.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least`` to each edge: the minimum of the given endpoint and its neighbours. Salts high-degree nodes."""
    nodes = edges.select(
        F.explode(F.array("high", "low")).alias("node"), "low"
    ).groupBy("node")
    nodes = nodes.agg(
        F.min("low").alias("least"), F.count("*").alias("edges")
    ).withColumnRenamed("node", endpoint_col)
    return join_salted(
        edges, nodes, endpoint_col, uses="edges", spread_by=F.struct("high", "low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("high", "low")).alias("side", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.min("side").alias("side")
    )
    return nodes.filter((F.col("side") == 0) & (F.col("edges") > 1)).isEmpty()
