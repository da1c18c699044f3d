"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from confsearch.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has two bigint columns ``a`` and ``b``; returns ``node`` and ``component``,
    the smallest node that can be reached. Nodes without an edge to another node are left out.

    Each round hangs a node's larger neighbours on its smallest neighbour, then does the same
    for its smaller ones, until every node hangs on the smallest of its component. The number
    of rounds grows with the logarithm of the graph's size. Smallest neighbours are combined
    before the shuffle, so a node with very many edges is no hot group."""
    down = lambda df: df.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges = written(down(edges).distinct(), "edges")
    before, now = None, state(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = edges.select(F.col("b").alias("a"), F.col("a").alias("up")).join(lowest, "a")
        hung = hung.select(F.col("up").alias("a"), F.col("low").alias("b")).distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        joined = hung.join(lowest, "a")
        flat = joined.select("a", F.col("low").alias("b")).unionByName(
            joined.select(F.col("b").alias("a"), F.col("low").alias("b")))
        edges = written(down(flat).distinct(), "edges")
        before, now = now, state(edges)
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
