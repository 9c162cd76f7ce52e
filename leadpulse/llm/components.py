"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadpulse.llm.scratch import stored


def _stars(edges: DataFrame, to_larger: bool) -> DataFrame:
    """Link each node's neighbours to the least node around it: the larger ones, or the rest."""
    both = edges.union(edges.select("b", "a")) if to_larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    linked = both.join(least, "a")
    if to_larger:
        return linked.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least")).filter("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (a, b); the least node names a component.

    Alternates between linking larger and smaller neighbours to the least one until nothing
    changes: rounds grow with the logarithm of the longest path, and the table never grows.
    A node with very many edges is reduced before the shuffle and its join is split as skewed.
    """
    edges = stored(edges.select("a", "b").filter("a != b").distinct(), "edges")
    state = None
    while True:
        edges = stored(_stars(_stars(edges, True), False), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
