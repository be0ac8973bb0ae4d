"""What each text filter removes, for every order in which the filters can run.

Filters overlap: what the second one removes depends on the first. Documents are
reduced to counts per part of the corpus and set of failed filters, at most 32
cells a part. Each cell is then folded over an array of all orders and steps, and
the results of a part's cells are added up element by element. So the texts are
read once, whatever the number of orders.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.text import WORD

# What makes a document fail; E, a text seen before, depends on the other documents.
FILTERS = {
    "A": "under 50 words",
    "B": "fewer than 65 different words in 100",
    "C": "more than 5 capital letters A-Z in 100 characters",
    "D": "holds one of the characters # $ % & * |",
    "E": "same text as a document with a smaller id",
}
BIT = {letter: 1 << i for i, letter in enumerate(FILTERS)}
_COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
_LAST = (1 << 63) - 1


def failed_alone(text: Column) -> Column:
    """Bits of the filters A to D that a text fails; a missing text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WORD.replace("^", "")), "")
    checks = {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    return sum((F.lit(BIT[letter]) * check.cast("int") for letter, check in checks.items()), F.lit(0))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones per part (the source) and set of failed filters.

    Copies of one text collapse inside each task before they are shuffled, also
    when they are a third of all rows.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        failed_alone(F.col("text")).alias("failed"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    same = ["digest", "part", "failed", "good", "toxic"]
    by_id = (judged.join(marks, "doc_id", "left").withColumn("doc_id", F.coalesce("doc_id", F.lit(_LAST)))
             .fillna(False, ["good", "toxic"]).groupBy("doc_id", *same).agg(F.count(F.lit(1)).alias("n")))
    by_text = by_id.groupBy(*same).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    smallest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.when(F.col("first.doc_id") == smallest, F.col("first.n")).otherwise(0)
    split = F.array(F.struct(F.col("failed"), F.col("originals").alias("n")),
                    F.struct((F.col("failed") + BIT["E"]).alias("failed"), (F.col("n") - F.col("originals")).alias("n")))
    return (by_text.withColumn("originals", originals)
            .select("part", "good", "toxic", F.inline(split)).groupBy("part", "failed")
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good").cast("int")).alias("good"),
                 F.sum(F.col("n") * F.col("toxic").cast("int")).alias("toxic")))


def _all_steps() -> Column:
    """Every order's steps: the order, the step's number, its filter's bit and the bits of those before it."""
    steps = [{"filter_order": "".join(order), "step": i + 1, "bit": BIT[order[i]], "before": sum(BIT[f] for f in order[:i])}
             for order in permutations(FILTERS) for i in range(len(order))]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,bit:int,before:int>>")


def _effect(cell: Column, step: Column) -> Column:
    """Counts that one cell adds to one step."""
    failed, n = cell["failed"], cell["n"]
    fails, gone = failed.bitwiseAND(step["bit"]) > 0, failed.bitwiseAND(step["before"]) > 0
    here = fails & ~gone
    values = [(~fails & ~gone, n), (here, n), (fails & gone, n), (failed == step["bit"], n), (here, cell["good"]), (here, cell["toxic"])]
    return F.struct(*(F.when(holds, value).otherwise(F.lit(0)).cast("long").alias(name)
                      for name, (holds, value) in zip(_COUNTS, values, strict=True)))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, with the documents counted there.

    kept: left after the step. removed: removed by it. redundant: failing its
    filter, but removed before. unique_fails: failing this filter only. good_lost
    and toxic_lost: removed here and labelled good or toxic. shapley: what the
    filter removes in all orders together; divided by 120, that is its fair share.

    NULL texts count as empty, NULL sources as the part ''. Each repeated row
    counts; rows without doc_id come after all others, and repeats of one doc_id
    are not copies of each other. Where labels repeat a doc_id, one mark is
    enough. No documents give no rows; other columns are not read.
    """
    cells = failure_cells(docs, labels).groupBy("part").agg(
        F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells")).withColumn("steps", _all_steps())
    nothing = F.transform("steps", lambda _: F.struct(*(F.lit(0).cast("long").alias(name) for name in _COUNTS)))
    total = F.aggregate("cells", nothing, lambda sums, cell: F.zip_with(
        sums, F.transform("steps", lambda step: _effect(cell, step)),
        lambda a, b: F.struct(*((a[name] + b[name]).alias(name) for name in _COUNTS))))
    counted = (cells.select("part", F.inline(F.arrays_zip("steps", total.alias("counts"))))
               .select("part", "steps.filter_order", "steps.step", "steps.bit", "counts.*"))
    every_order = Window.partitionBy("part", "bit")
    return counted.withColumn("shapley", F.sum("removed").over(every_order)).drop("bit")
