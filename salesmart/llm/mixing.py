"""Mix sources to target weights by hash thresholds.

Every source gets a word budget. A budget of 1.4 times the source takes each
document once and 40% of them a second time. Which ones is decided by a hash
of the document's key: those below the source's threshold. The threshold comes
from histograms, without sorting documents: words are summed by source and
hash bucket, the bucket in which the budget runs out is found, and only that
bucket is summed again on finer buckets.

Because a budget's threshold only moves up when the budget grows, a larger mix
contains the smaller one, and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.text import broadcast_if_small, saved

SEED = 20_011
# The three histograms read these numbers of hash bits, from the top.
LEVELS = (12, 12, 12)
_TOP = 64 - sum(LEVELS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total: float, most: float) -> DataFrame:
    """Word budget of each source: (source, source_size, target).

    ``sizes`` has one row per source. Weights are dealt to the sources in code
    point order, NULL last, starting anew when they run out. Together the
    targets are ``total`` times all words; a target stops at ``most`` times its
    source, and the others share the excess by weight.

    Sources sorted by how soon they reach their limit: as long as they are
    limited, the budget per unit of weight left for the others rises, then it
    falls. Its maximum is therefore the level at which nobody is above a limit.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    dealt = F.element_at(F.array(*map(F.lit, map(float, weights))),
                         ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    soonest = Window.orderBy("_reached", F.col("source").asc_nulls_last())
    everyone = Window.partitionBy()
    return (sizes.withColumn("_weight", dealt).withColumn("_limit", F.col("source_size") * float(most))
            .withColumn("_reached", F.col("_limit") / F.col("_weight"))
            .withColumn("_spent", F.coalesce(F.sum("_limit").over(soonest.rowsBetween(Window.unboundedPreceding, -1)),
                                             F.lit(0.0)))
            .withColumn("_left", F.sum("_weight").over(soonest.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("_level", F.max((F.sum("source_size").over(everyone) * float(total) - F.col("_spent"))
                                        / F.col("_left")).over(everyone))
            .select("source", "source_size", F.least("_limit", F.col("_level") * F.col("_weight")).alias("target")))


def _bucket(hashed: Column, level: int) -> Column:
    """The hash bits that count at a level, as a number."""
    shift = 64 - sum(LEVELS[:level + 1])
    return F.shiftrightunsigned(hashed, shift).bitwiseAND((1 << LEVELS[level]) - 1)


def _thresholds(words: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source the number below which a document's top hash bits get it one more copy."""
    edge = budgets.select("source", F.lit(0).cast("long").alias("_prefix"), F.col("_rest").alias("_open"))
    for level, bits in enumerate(LEVELS):
        known = F.shiftrightunsigned("_hash", 64 - sum(LEVELS[:level])) if level else F.lit(0)
        within = (words.join(broadcast_if_small(edge.withColumnRenamed("source", "_source")),
                             F.col("source").eqNullSafe(F.col("_source")) & (known == F.col("_prefix")))
                  .groupBy("source", "_prefix", "_open", _bucket(F.col("_hash"), level).alias("_bucket"))
                  .agg(F.sum("size").alias("_words")))
        upto = F.sum("_words").over(Window.partitionBy("source").orderBy("_bucket"))
        found = (within.withColumn("_upto", upto).where(F.col("_upto") >= F.col("_open") - F.lit(1e-6))
                 .groupBy("source", "_prefix", "_open").agg(F.min(F.struct("_bucket", "_upto", "_words")).alias("_b")))
        edge = saved(found.select(
            "source", (F.shiftleft("_prefix", bits) + F.col("_b._bucket")).alias("_prefix"),
            (F.col("_open") - F.col("_b._upto") + F.col("_b._words")).alias("_open"),
            F.col("_b._words").alias("_last")), "mix-edge").drop(*["_last"] * (level + 1 < len(LEVELS)))
    # The last bucket is taken whole if that comes nearer to the budget.
    return edge.select("source", (F.col("_prefix") + (F.col("_open") > F.col("_last") / 2).cast("long"))
                       .alias("_threshold"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5, most: float = 2.0,
                seed: int = SEED) -> DataFrame:
    """Add to each document its source_size, target and ``copies``, how often the mix takes it.

    ``docs`` needs doc_id, source and size (a word count; NULL counts as 0);
    other columns are kept, but for earlier ones with the names of the results.
    Rows that repeat a doc_id share one decision. A source without words has
    target 0 and keeps its documents once.
    """
    hashed = F.xxhash64(F.lit(seed), F.col("doc_id"))
    size = F.coalesce(F.col("size"), F.lit(0)).cast("long")
    words = saved(docs.select("source", hashed.alias("_hash"), size.alias("size")), "mix-words")
    sizes = words.groupBy("source").agg(F.sum("size").alias("source_size"))
    every = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(1)
    budgets = saved(source_targets(sizes, weights, total, most).withColumn("_every", every)
                    .withColumn("_rest", F.greatest(F.lit(0.0), F.col("target") - F.col("_every") * F.col("source_size"))),
                    "mix-budgets")
    limits = _thresholds(words, budgets).withColumnRenamed("source", "_other")
    plan = saved(budgets.join(limits, F.col("source").eqNullSafe(F.col("_other")), "left")
                 .select(F.col("source").alias("_source"), F.col("source_size").alias("_size"),
                         F.col("target").alias("_target"), "_every", F.coalesce("_threshold", F.lit(0)).alias("_threshold")),
                 "mix-plan")
    more = (F.shiftrightunsigned(hashed, _TOP) < F.col("_threshold")).cast("long")
    return (docs.join(broadcast_if_small(plan), F.col("source").eqNullSafe(F.col("_source")))
            .withColumns({"source_size": F.col("_size"), "target": F.col("_target"),
                          "copies": (F.col("_every") + more).cast("int")})
            .drop("_source", "_size", "_target", "_every", "_threshold"))


def repeat_by_copies(mixed: DataFrame) -> DataFrame:
    """Each document as many times as the mix takes it, without the mixing columns."""
    return (mixed.where(F.col("copies") > 0)
            .withColumn("copies", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
            .drop("source_size", "target", "copies", "size"))
