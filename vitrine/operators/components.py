"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import shared_dir


def _to_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it or itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return both.where("b > a").join(least, "a").select(F.col("least").alias("a"), "b").distinct()


def _to_smallest_below(edges: DataFrame) -> DataFrame:
    """Link a node, and every smaller node next to it, to the smallest of them."""
    least = edges.groupBy("b").agg(F.min("a").alias("least"))
    lower = edges.join(least, "b").select(F.col("least"), F.col("a").alias("node"))
    links = lower.unionByName(least.select("least", F.col("b").alias("node")))
    return links.where("node != least").select(F.col("least").alias("a"), F.col("node").alias("b")).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for each node of
    ``edges`` (columns a < b) but the roots.

    Nodes are linked to smaller and smaller neighbours until every component is a star, which
    takes a number of rounds that grows with the logarithm of its size. Each round is written
    to the shared checkpoint folder; only a count and a checksum reach the driver.
    """
    shared_dir(edges.sparkSession)
    edges, before = edges.distinct().checkpoint(), None
    while True:
        edge = F.xxhash64("a", "b").cast("decimal(38,0)")
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(edge)).first())
        if now == before or now[0] == 0:
            return edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
        edges, before = _to_smallest_below(_to_smallest_neighbour(edges)).checkpoint(), now
