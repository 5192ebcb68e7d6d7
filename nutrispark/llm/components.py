"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutrispark.llm.storage import materialize


def _downward(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller end; no loops."""
    return (
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (
        both.join(least, "a")
        .filter(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
        least.select("a", F.col("least").alias("b"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge to another node.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; rows with a
    null end and loops are ignored. Returns ``node`` and ``component``, the
    smallest node reachable from it. Alternating star contraction needs a
    number of rounds logarithmic in the size of a component, and each round
    only takes minima and joins them back, so a node with very many edges is
    combined before the shuffle and split by adaptive execution after it.
    """
    current = materialize(_downward(edges), "edges")
    while True:
        # In a finished graph every node points at one root and no root points on.
        open_ends = (
            current.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .union(current.select("b", F.lit(0), F.lit(1)))
            .groupBy("node")
            .agg(F.sum("up").alias("up"), F.max("down").alias("down"))
            .filter((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0)))
        )
        if open_ends.isEmpty():
            break
        current = materialize(_downward(_small_star(_downward(_large_star(current)))), "edges")
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
