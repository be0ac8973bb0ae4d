"""One row per key: the first row in a total order over all columns.

Done as a grouped ``min`` over a struct, so each task keeps one candidate per
key before the shuffle; a key holding a third of all rows still costs one
small row per task, unlike a window that sorts all of that key's rows in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """For each ``keys`` value, the row smallest in ``order`` (ascending, NULLs last).

    Text compares by binary code points. Output columns keep ``df``'s order.
    """
    # (is_null, value) pairs sort a NULL after every value, as NULLS LAST asks.
    ranked = F.struct(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(f"o{i}")
                        for i, c in enumerate(order)])
    rest = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.min(F.struct(ranked.alias("k"), *[F.col(c) for c in rest])).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col("_best").getField(c).alias(c) for c in df.columns])
