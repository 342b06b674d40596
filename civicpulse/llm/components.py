"""Connected components of an edge table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.common import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger neighbours, or its smaller ones and itself, on its smallest neighbour."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    near = both if larger else both.where("v < u")
    least = near.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    moved = near.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    if larger:
        moved = moved.where("a > b")
        own = least.where("m < u").select(F.col("u").alias("a"), F.col("m").alias("b"))
    else:
        own = least.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(own).where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """For each node of the edges (``a``, ``b``): ``node`` and ``component``, the smallest node reachable.

    Every step is an aggregation and a join over the edges, written to the shared folder; the
    number of steps grows with the logarithm of the longest path.  Nodes without an edge to
    another node are not returned.
    """
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        edges = stored(_star(_star(edges, larger=True), larger=False), "edges")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
