"""Connected components of a graph given as edges, by alternating large and small stars.

Each step replaces a node's edges by edges to its smallest neighbour; the graph shrinks to stars
around the smallest node of every component in a few steps. Edges stay distributed throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import shared_dir


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with ``m``, the smallest of ``a`` and its neighbours."""
    smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return edges.join(smallest, "a")


def _sum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``node`` and its component's smallest node, ``root``, for every node of ``edges`` (columns ``a``, ``b``).

    Loops, repeated edges and either direction are allowed; an edge with a NULL end is ignored.
    """
    shared_dir(edges.sparkSession)
    down = edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    down = down.distinct().checkpoint()
    before = None
    while (now := _sum(down)) != before:
        before = now
        both = down.union(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _to_smallest(large)
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(small.select("a", F.col("m").alias("b")))
        down = small.where("a != b").distinct().checkpoint()
    nodes = down.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.union(down.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
