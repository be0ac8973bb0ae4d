"""Ordered selection: global top-k and exact top-rank rows within groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.keys import dense_ids


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-task top-k and a merge."""
    return df.orderBy(*order).limit(k)


def rank_within(df: DataFrame, groups: list[str], order: Column, max_rank: int, name: str = "rank",
                buckets: int = 64, bucket_key: list[str] | None = None) -> DataFrame:
    """Rows whose rank in their group is at most ``max_rank``; ties share a rank.

    The rank is 1 plus the number of rows of the group that come strictly
    before in ``order`` (SQL RANK). A group can be as large as the table, so
    ranking runs twice: first within hash buckets of the group (each bucket
    keeps its rows of rank <= max_rank), then over the survivors of the whole
    group. A row's bucket rank never exceeds its group rank, so every row of
    group rank <= max_rank survives, and so does every row ranked before it;
    the second rank is therefore exact.
    """
    key = bucket_key or [c for c in df.columns if c not in groups]
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in key]), F.lit(buckets))
    first = (df.withColumn("_bucket", bucket)
             .withColumn("_r1", F.rank().over(Window.partitionBy(*groups, "_bucket").orderBy(order)))
             .where(F.col("_r1") <= max_rank).drop("_bucket", "_r1"))
    ranked = first.withColumn(name, F.rank().over(Window.partitionBy(*groups).orderBy(order)).cast("int"))
    return ranked.where(F.col(name) <= max_rank)


def rank_all(df: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Every row with its rank (SQL RANK) in its group, largest ``value`` first, NULLs last.

    A group may be as large as the table, so no window sorts it whole: rows are
    numbered over range partitions, and a row's rank is the distance from the
    first row of its group to the first row with its value.
    """
    placed = dense_ids(df, [F.col(group).asc_nulls_last(), F.col(value).desc_nulls_last()], "_place")
    tied = placed.groupBy(F.col(group).alias("_g"), F.col(value).alias("_v")).agg(F.min("_place").alias("_first"))
    starts = tied.groupBy(F.col("_g").alias("_group")).agg(F.min("_first").alias("_start"))
    ranks = tied.join(starts, F.col("_g").eqNullSafe(F.col("_group"))).select(
        "_g", "_v", (F.col("_first") - F.col("_start") + 1).cast("int").alias(name))
    return (placed.join(ranks, F.col(group).eqNullSafe(F.col("_g")) & F.col(value).eqNullSafe(F.col("_v")))
            .drop("_place", "_g", "_v"))
