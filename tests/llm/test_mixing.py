from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.llm.mixing import mix_sources, repeat_by_copies
from salesmart.llm.text import word_count

SIZES = {"a": 50_000, "b": 3_000, None: 20_000, "c": 400, "d": 90_000, "z": 0}


def targets_by_rounds(sizes: dict, total: float = 1.5, most: float = 2.0) -> dict:
    """Share by weight, hold back what is above a limit, and share the rest again until nothing is."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    fixed: dict = {}
    while True:
        left = total * sum(sizes.values()) - sum(fixed.values())
        free = [s for s in sizes if s not in fixed]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: most * sizes[s] for s in over}


@pytest.fixture(scope="module")
def sized(spark):
    rows, number = [], 0
    for source, size in SIZES.items():
        for k in range(max(2, size // 40)):
            rows.append((number, source, min(40, size), "kept", 7))
            number += 1
    return spark.createDataFrame(rows, "doc_id long, source string, size long, target string, extra int")


def test_sources_come_near_their_targets(sized):
    mixed = mix_sources(sized)
    found = {r["source"]: r for r in mixed.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
        F.max("copies").alias("most"), F.sum("size").alias("size"), F.first("source_size").alias("source_size")).collect()}
    expected = targets_by_rounds({s: found[s]["size"] for s in SIZES})
    for source, row in found.items():
        assert row["target"] == pytest.approx(expected[source])
        assert abs(row["taken"] - row["target"]) <= 40
        assert row["most"] <= 2 and row["source_size"] == row["size"]
    again = mix_sources(sized.repartition(5)).select("doc_id", "copies")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, mixed.select("doc_id", "copies").collect()))


def test_larger_mixes_contain_smaller_ones(sized):
    small, large = (dict(map(tuple, mix_sources(sized, total=t).select("doc_id", "copies").collect())) for t in (0.7, 1.2))
    assert all(large[d] >= n for d, n in small.items() if n)


def test_odd_documents(docs, no_docs):
    mixed = mix_sources(docs.withColumn("size", word_count(F.col("text"))))
    assert mixed.count() == docs.count()
    repeated = repeat_by_copies(mixed)
    assert repeated.columns == docs.columns
    assert repeated.count() == mixed.agg(F.sum("copies")).first()[0]
    assert mix_sources(no_docs.withColumn("size", F.lit(1))).count() == 0
