from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm.rp_forest import nearest_neighbours


def by_all_pairs(vectors: list[tuple[int, list[float]]], is_query, k: int) -> dict[int, list[tuple[int, float]]]:
    out = {}
    for q, v in filter(lambda r: is_query(r[0]), vectors):
        scores = [(i, float((np.array(v) * np.array(w)).sum())) for i, w in vectors if i != q]
        out[q] = sorted(scores, key=lambda s: (-s[1], s[0]))[:k]
    return out


def collect(df) -> dict[int, list[tuple[int, float]]]:
    out: dict = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, rng.normal(size=32).tolist()) for i in range(3000)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found, expected = collect(nearest_neighbours(df, F.col("vec_id") % 50 == 0)), by_all_pairs(vectors, lambda i: i % 50 == 0, 20)
    assert found.keys() == expected.keys()
    hits = 0
    for query, near in expected.items():
        shared = dict(found[query]).keys() & dict(near).keys()
        assert all(dict(found[query])[i] == pytest.approx(dict(near)[i], rel=1e-12) for i in shared)
        hits += len(shared)
    assert hits >= 0.9 * 20 * len(expected)


def test_ties_copies_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0], "x") for i in range(30)] + [(30, [2.0, 1.0], "x"), (31, [-1.0, 0.5], "x"), (31, [-1.0, 0.5], "x"),
            (40, None, "x"), (50, [0.0, 0.0], "x"), (60, [nan, 1.0], "x"), (70, [None, 1.0], "x"), (80, [inf, 1.0], "x"),
            (90, [1.0], "x"), (None, [1.0, 1.0], None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    used = sorted({(i, tuple(v)) for i, v, _ in rows[:33]})
    found = collect(nearest_neighbours(df, F.col("vec_id") % 10 == 0, k=5, share=1.0))
    assert found == by_all_pairs(used, lambda i: i % 10 == 0, 5)
    everyone = collect(nearest_neighbours(df.where("vec_id in (0, 30, 31)"), F.col("vec_id") == 30, share=1.0))
    assert [i for i, _ in everyone[30]] == [0, 31]
    assert nearest_neighbours(df.limit(0), F.col("vec_id") == 0).count() == 0
    assert nearest_neighbours(df, F.col("vec_id") == -1).count() == 0


@pytest.mark.parametrize("different", [2, 5, 21, 31, 60])
def test_few_different_vectors_are_searched_whole(spark, different):
    rng = np.random.default_rng(different)
    vectors = [(i, rng.normal(size=16).tolist()) for i in range(different)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found, expected = collect(nearest_neighbours(df, F.col("vec_id") % 2 == 0)), by_all_pairs(vectors, lambda i: i % 2 == 0, 20)
    assert {q: [i for i, _ in near] for q, near in found.items()} == {q: [i for i, _ in near] for q, near in expected.items()}


def test_recall_beside_many_copies(spark):
    """A third of the rows are one vector amid the others, whose leaves are opened early."""
    rng = np.random.default_rng(6)
    vectors = [(i, (np.ones(32) if i % 3 == 1 else 1 + rng.normal(size=32)).tolist()) for i in range(3000)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found, expected = collect(nearest_neighbours(df, F.col("vec_id") % 60 == 0)), by_all_pairs(vectors, lambda i: i % 60 == 0, 20)
    hits = sum(len(dict(found[q]).keys() & dict(near).keys()) for q, near in expected.items())
    assert hits >= 0.9 * 20 * len(expected)


@pytest.mark.parametrize("one_side", [False, True])
def test_long_vectors_are_found_however_far_they_lie(spark, one_side):
    """The largest products are those of long vectors, which lie far from a short query."""
    rng = np.random.default_rng(8)
    drawn = rng.normal(size=(3000, 32)) * np.exp(rng.normal(size=(3000, 1)))
    vectors = [(i, v.tolist()) for i, v in enumerate(np.abs(drawn) if one_side else drawn)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    found, expected = collect(nearest_neighbours(df, F.col("vec_id") % 50 == 0)), by_all_pairs(vectors, lambda i: i % 50 == 0, 20)
    assert {q: [i for i, _ in near] for q, near in found.items()} == {q: [i for i, _ in near] for q, near in expected.items()}
