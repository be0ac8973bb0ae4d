"""Nearest neighbours by a forest of random-projection trees.

The trees are fitted on a bounded sample of the different vectors: each node cuts its part of the sample
in half by a hyperplane across the line between two of its vectors. All rows
are then indexed by the leaf they reach in every tree.

A query opens leaves from one queue shared by all trees, in the order of how
far it lies from the worst cut on the way to the leaf, until the opened leaves
hold ``share`` of the sample, and at least ``LEAST`` vectors of it for each
neighbour asked for. Tables with few different vectors are thus searched whole,
and copies of a vector do not crowd out others.

The k-th best row found there is a floor. A leaf's rows lie in a ball, which limits
their inner product with the query; the leaves of one tree that may still reach the
floor are then opened too, so no nearer row is missed, whatever the lengths and
clusters of the vectors. Clustered vectors leave most leaves shut.

Queries meet the rows in blocks: each task holds one block of queries and runs
over one part of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.text import saved

SAMPLE = 4096
TREES, DEPTH = 32, 7
SHARE = 0.6
LEAST = 10
QUERY_BLOCK = 4096
ROW_BLOCK = 8192
QUERIES_AT_ONCE = 256
NEIGHBOURS = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class Forest:
    """Hyperplanes (tree, node, dimension) and offsets; node k has children 2k + 1 and 2k + 2."""

    planes: np.ndarray
    offsets: np.ndarray
    sample_leaves: np.ndarray

    @property
    def depth(self) -> int:
        return int(self.planes.shape[1] + 1).bit_length() - 1

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf number of each vector in each tree, counted through all trees."""
        out = np.empty((len(vectors), len(self.planes)), np.int32)
        for tree, (planes, offsets) in enumerate(zip(self.planes, self.offsets, strict=True)):
            right = vectors @ planes.T >= offsets
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + right[np.arange(len(vectors)), node]
            out[:, tree] = node - len(planes) + tree * (len(planes) + 1)
        return out

    def queue(self, query: np.ndarray) -> np.ndarray:
        """Priority of every leaf of all trees: the distance to the worst cut that keeps the query out."""
        beyond = self.planes @ query - self.offsets
        worst = np.zeros((len(self.planes), 1))
        for level in range(self.depth):
            cut = beyond[:, (1 << level) - 1:(2 << level) - 1]
            worst = np.stack([np.maximum(worst, cut), np.maximum(worst, -cut)], axis=2).reshape(len(worst), -1)
        return worst.ravel()

    def opened(self, query: np.ndarray, share: float, least: int) -> np.ndarray:
        """Which leaves a search opens until they hold ``share`` and more than ``least`` vectors of the sample."""
        queue = self.queue(query)
        reached = queue[self.sample_leaves].min(axis=1)
        last = min(len(reached) - 1, max(least, int(np.ceil(share * len(reached)))))
        return queue <= np.partition(reached, last)[last]


def fit_forest(sample: np.ndarray, trees: int = TREES, depth: int = DEPTH, seed: int = 7) -> Forest:
    """Fit trees on a sample of vectors."""
    rng = np.random.default_rng(seed)
    planes = np.zeros((trees, (1 << depth) - 1, sample.shape[1]))
    offsets = np.zeros(planes.shape[:2])
    for tree in range(trees):
        parts = [np.arange(len(sample))]
        for node in range(planes.shape[1]):
            part = parts[node]
            plane = rng.normal(size=sample.shape[1])
            if len(part) > 1:
                a, b = sample[rng.choice(part, 2, replace=False)]
                plane = a - b if (a != b).any() else plane
            plane /= np.linalg.norm(plane)
            along = sample[part] @ plane
            cut = np.median(along) if len(part) else 0.0
            planes[tree, node], offsets[tree, node] = plane, cut
            parts += [part[along < cut], part[along >= cut]]
    forest = Forest(planes, offsets, np.empty((0, trees), np.int32))
    return Forest(planes, offsets, forest.leaves(sample))


def _usable(vector: Column) -> Column:
    """Neither NULL nor all zero, and every component finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)) \
        & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _floors(forest: Forest, share: float, k: int, queries: np.ndarray, rows: np.ndarray, leaves: np.ndarray,
            other: np.ndarray) -> np.ndarray:
    """Inner product of each query's k-th best row in the leaves that its search opens; -inf if they hold fewer."""
    floors = np.full(len(queries), -np.inf)
    for i, query in enumerate(queries):
        candidates = np.flatnonzero(forest.opened(query, share, LEAST * k)[leaves].any(axis=1) & other[i])
        if len(candidates) >= k:
            floors[i] = np.partition(rows[candidates] @ query, -k)[-k]
    return floors


def _reaching(queries: np.ndarray, floors: np.ndarray, rows: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) positions of all products that reach the query's floor; leaves whose ball cannot reach it stay shut."""
    balls = []
    for tree in leaves.T:
        order = np.argsort(tree, kind="stable")
        members = np.split(order, np.flatnonzero(np.diff(tree[order])) + 1)
        centres = np.stack([rows[m].mean(axis=0) for m in members])
        radii = np.array([np.linalg.norm(rows[m] - c, axis=1).max() for m, c in zip(members, centres, strict=True)])
        balls.append((sum(len(m) * r for m, r in zip(members, radii, strict=True)), members, centres, radii))
    _, members, centres, radii = min(balls, key=lambda b: b[0])
    limits = queries @ centres.T + np.linalg.norm(queries, axis=1)[:, None] * radii
    found = []
    for leaf, held in enumerate(members):
        asked = np.flatnonzero(~(limits[:, leaf] < floors))
        query, row = np.nonzero(~(queries[asked] @ rows[held].T < floors[asked, None]))
        found.append((asked[query], held[row]))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _nearest(forest: Forest, share: float, k: int, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray,
             rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query_id, vec_id, score) arrays of each query's k best among the rows."""
    leaves = forest.leaves(rows)
    longest = np.linalg.norm(rows, axis=1).max()
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        asked, asked_ids = (a[start:start + QUERIES_AT_ONCE] for a in (queries, query_ids))
        floors = _floors(forest, share, k, asked, rows, leaves, asked_ids[:, None] != ids)
        # Rounding must not keep a row out that ties with the floor.
        query, row = _reaching(asked, floors - 1e-12 * longest * np.linalg.norm(asked, axis=1), rows, leaves)
        query, row = (a[asked_ids[query] != ids[row]] for a in (query, row))
        # A product summed row by row, so that equal vectors get equal scores wherever they lie.
        scores = np.concatenate([(rows[row[i:i + ROW_BLOCK]] * asked[query[i:i + ROW_BLOCK]]).sum(axis=1)
                                 for i in range(0, max(1, len(row)), ROW_BLOCK)])
        order = np.lexsort((ids[row], -scores, query))
        query, row, scores = query[order], row[order], scores[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        yield asked_ids[query[best]], ids[row[best]], scores[best]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, share: float = SHARE, trees: int = TREES,
                       depth: int = DEPTH, sample: int = SAMPLE) -> DataFrame:
    """The k nearest rows of every query row: (query_id, rank, vec_id, score).

    ``vectors`` needs vec_id and embedding; other columns are not read.
    ``is_query`` is a condition on vec_id. Nearest is the largest inner product
    in double precision, ties go to the smaller vec_id; a row is never its own
    neighbour. Vectors that are NULL, zero or hold NULL or non-finite components
    take no part, nor do those whose length differs from the most common one.
    Rows that repeat a vec_id count once, with the smallest of their vectors.
    """
    spark = vectors.sparkSession
    embedding = F.col("embedding").cast("array<double>")
    clean = saved(vectors.select(F.col("vec_id").cast("long"), embedding.alias("embedding"))
                  .where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
                  .groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "vectors")
    lengths = clean.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], NEIGHBOURS)
    clean = clean.where(F.size("embedding") == lengths["n"])

    different = clean.agg(F.count_distinct(F.xxhash64("embedding"))).first()[0]
    drawn = F.pmod(F.xxhash64("embedding"), F.lit(1_000_003)) < F.lit(1_000_003 * sample / different)
    chosen = clean.where(drawn).groupBy("embedding").agg(F.min("vec_id").alias("vec_id")).orderBy("vec_id").toArrow()
    fitted = fit_forest(_matrix(chosen["embedding"].combine_chunks()), trees, depth)
    forest = spark.sparkContext.broadcast(fitted)

    # Of equal vectors only the k + 1 smallest ids can be among a query's k nearest.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    rows = clean.withColumn("_n", F.row_number().over(copies)).where(F.col("_n") <= k + 1).drop("_n")
    queries = clean.where(is_query)
    parts = -(-lengths["count"] // ROW_BLOCK)
    blocks = -(-queries.count() // QUERY_BLOCK)
    # Each part of the rows meets each block of the queries in one task.
    part, block = F.pmod(F.xxhash64("vec_id"), F.lit(parts)), F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    left = queries.withColumns({"block": block, "part": F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))})
    right = rows.withColumns({"part": part, "block": F.explode(F.sequence(F.lit(0), F.lit(max(0, blocks - 1))))})

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(held):
            vectors = [_matrix(t["embedding"].combine_chunks()) for t in (asked, held)]
            ids = [t["vec_id"].to_numpy() for t in (asked, held)]
            found = list(_nearest(forest.value, share, k, ids[0], vectors[0], ids[1], vectors[1]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    near = (left.groupBy("part", "block").cogroup(right.groupBy("part", "block"))
            .applyInArrow(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
