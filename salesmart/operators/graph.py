"""Connected components of a graph, as joins over its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its component.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. Chains fold
    up, so the number of rounds grows with the logarithm of the longest one.
    The steps are joins against one row per node, which adaptive execution can
    split where a node has very many edges. Each round is checkpointed, which
    keeps the lineage short and survives lost executors. Returns (node,
    component) for all nodes that an edge joins to another.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("u").agg(F.min("v").alias("low"))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(u, v))")).first())

    now = (edges.where(F.col(a) != F.col(b))
           .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint())
    before, after = None, state(now)
    while before != after:
        both = now.unionAll(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        upward = (both.join(smallest(both), "u").where(F.col("v") > F.col("u"))
                  .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct())
        low = smallest(upward)
        downward = (upward.join(low, "u").where(F.col("v") > F.col("low"))
                    .select(F.col("v").alias("u"), F.col("low").alias("v")))
        now = downward.unionAll(low.select("u", F.col("low").alias("v"))).distinct().checkpoint()
        before, after = after, state(now)
    roots = now.select(F.col("v").alias("u"), "v").distinct()
    return now.unionAll(roots).select(F.col("u").alias("node"), F.col("v").alias("component"))
