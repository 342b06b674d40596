"""Pairs of members that occur in the same sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shared_sets(sets: DataFrame, members: str, **measures: Column) -> DataFrame:
    """One row per pair of different members that share a set: (a, b, n_sets, overlap, *measures).

    ``members`` is an array column without nulls or repeats; ``a`` comes before ``b``.  ``overlap`` is
    n_sets over the number of sets that hold at least one of both, and ``measures`` are aggregates over
    the shared sets.  Counts are combined before they are shuffled, by pair and by member, so a member
    of very many sets costs no task more than one row per partner.
    """
    ones = sets.select("*", F.explode(members).alias("a"))
    pairs = ones.select("*", F.explode(F.filter(members, lambda m: m > F.col("a"))).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_sets"), *[m.alias(n) for n, m in measures.items()])
    sizes = sets.select(F.explode(members).alias("member")).groupBy("member").agg(F.count(F.lit(1)).alias("size"))
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("member").alias(side), F.col("size").alias(f"_{side}")), side)
    return pairs.select("a", "b", "n_sets", (F.col("n_sets") / (F.col("_a") + F.col("_b") - F.col("n_sets"))).alias("overlap"), *measures)
