"""Near-duplicates by word shingles through a chosen-path similarity join.

Every document is a set of hashed shingles. Under many hash functions, two similar
sets mostly have the same smallest element; these minwise tokens branch the
documents into the nodes of several independent trees. Similar sets are likely to
share a node, others are not.

- Sets that fill a node together are first compared with one of them, the node's
  head. So a large family of near copies is linked by as many comparisons as it
  has members, not by all its pairs.
- A node whose members are all linked by then is done. Any other node branches
  again while it is large, each time by the tokens that its own path chooses.
- Small nodes are compared exhaustively. A node that stays large is dealt out in
  blocks, so that this holds for it too.

Short sketches of the tokens rule out most pairs; every link is confirmed on the
full sets. What a tree misses is left to chance, and repeated trees make it rare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import broadcast_if_small, saved, text_bytes
from salesmart.operators.graph import connected_components

# Each tree starts with two branches. A pair at similarity 0.85 shares none of 8 with probability 3 in 10 million.
TREES, BRANCHES = 4, 2
SKETCH = 128
LEVELS = 4
NODE_SETS = 1024
_RNG = np.random.default_rng(12)
_FACTORS = _RNG.integers(0, 1 << 63, SKETCH, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RNG.integers(0, 1 << 63, SKETCH, np.uint64)
_SETS = "doc_id long, n long, key long, tokens array<long>, sketch binary, hashes binary"
# Stands for a missing doc_id where documents are compared by id.
_NO_ID = (1 << 63) - 1


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Ascending hashes of a text's different shingles; fewer words than a shingle are one, no words none."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    rows = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, rows)), np.uint64))


def minwise(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each hash function."""
    least = np.full(SKETCH, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), 512):
        np.minimum(least, (hashes[at:at + 512, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return least


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Each document's shingles, their number, their minwise tokens, and a key that equal sets share."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[0].to_pylist(), text_bytes(batch[1]), strict=True):
                hashes = shingle_hashes(text, shingle_words)
                least = minwise(hashes)
                rows.append((doc_id, len(hashes), np.int64(np.uint64(xxhash.xxh64_intdigest(hashes.tobytes())).view(np.int64)),
                             least[:TREES * BRANCHES].view(np.int64), least.astype(np.uint8).tobytes(), hashes.tobytes()))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            columns = zip(*rows, strict=True) if rows else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             [part.split()[0] for part in _SETS.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(sets, _SETS)


def least_agreement(percent: int) -> float:
    """Share of equal sketch values that a pair at the wanted similarity falls below once in a million."""
    share = percent / 100
    return share - 5 * (share * (1 - share) / SKETCH) ** 0.5


def _alike(n: np.ndarray, other: int, percent: int) -> np.ndarray:
    """Whether sets of these sizes can be similar enough."""
    return 100 * np.minimum(n, other) >= percent * np.maximum(n, other)


def _contained(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """1 for each value that an ascending array holds, else 0."""
    return (ascending[np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)] == values).astype(np.int64)


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = int(_contained(a, b).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def _sketch_array(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SKETCH)


def _agreement(a: Column, b: Column) -> Column:
    @F.arrow_udf("double")
    def share(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array((_sketch_array(a) == _sketch_array(b)).mean(axis=1) if len(a) else [], pa.float64())

    return share(a, b)


def _full_sets(docs: DataFrame, sets: DataFrame, keys: DataFrame, shingle_words: int) -> DataFrame:
    """key and hashes of some sets, made again from their documents' texts.

    Few documents have anything like a near copy, so this costs less than keeping
    the hashes of all. A set can come more than once, if its document is repeated.
    """
    wanted = saved(sets.select("key", "first").join(keys.distinct(), "key", "left_semi").select("first"), "compared-documents")
    texts = docs.join(broadcast_if_small(wanted), F.coalesce("doc_id", F.lit(_NO_ID)) == F.col("first"), "left_semi")
    return saved(shingle_sets(texts, shingle_words).select("key", "hashes"), "compared-sets")


def _confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([_similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
                         for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.bool_())

    return (pairs.join(full.select(F.col("key").alias("a"), F.col("hashes").alias("_a")), "a")
            .join(full.select(F.col("key").alias("b"), F.col("hashes").alias("_b")), "b")
            .where(similar("_a", "_b")).select("a", "b").distinct())


def _roots(sets: DataFrame) -> DataFrame:
    """Every set in its first nodes: one for each branch of each tree."""
    return (sets.select("key", "first", "n", "sketch", F.posexplode("tokens").alias("branch", "token"))
            .select(F.xxhash64("branch", "token").alias("node"), "key", "first", "n", "sketch"))


def _children(members: DataFrame, percent: int) -> DataFrame:
    """Branch nodes again by tokens that each node chooses, on average 100 / percent of them.

    A pair at the wanted similarity then shares one child on average, however deep it is.
    """
    second = F.pmod(F.xxhash64("node", F.lit(-1)), F.lit(1000)) < int(1000 * (100 / percent - 1))
    chosen = F.when(second, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    place = F.pmod(F.xxhash64("node", "branch"), F.lit(SKETCH)).cast("int")
    return (members.withColumn("branch", F.explode(chosen)).withColumn("place", place)
            .withColumn("node", F.xxhash64("node", "place", F.expr("substring(sketch, place + 1, 1)"))).drop("branch", "place"))


def _unfinished(members: DataFrame) -> DataFrame:
    """Members of nodes that hold sets not linked to each other, with the node's size."""
    open_nodes = (members.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min("part").alias("_low"), F.max("part").alias("_high"))
                  .where("_low < _high").select("node", "size"))
    return members.join(broadcast_if_small(saved(open_nodes, "open-nodes")), "node")


def _compared_nodes(members: DataFrame, percent: int) -> DataFrame:
    """Branch large nodes up to ``LEVELS`` times, then cut all into cells of at most two blocks."""
    ready, level = [], 0
    waiting = saved(_unfinished(members), "join-level")
    while level < LEVELS and not (large := waiting.where(F.col("size") > NODE_SETS)).isEmpty():
        ready.append(waiting.where(F.col("size") <= NODE_SETS))
        waiting = saved(_unfinished(_children(large.drop("size"), percent)), "join-level")
        level += 1
    for part in ready:
        waiting = waiting.unionAll(part)
    blocks = F.ceil(F.col("size") / NODE_SETS).cast("int")
    own = F.pmod(F.xxhash64("key", "node"), F.col("blocks")).cast("int")
    return (waiting.withColumn("blocks", blocks).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "key", "part", "n", "sketch"))


def _promising(cells: DataFrame, percent: int) -> DataFrame:
    """Members of each cell whose sketch agrees with that of a member they are not linked to."""
    least = least_agreement(percent)

    def promising(held: pa.Table) -> pa.Table:
        n, part, sketch = held["n"].to_numpy(), held["part"].to_numpy(), _sketch_array(held["sketch"])
        found = np.zeros(len(n), bool)
        for i in range(len(n)):
            near = np.flatnonzero((part[i + 1:] != part[i]) & _alike(n[i + 1:], n[i], percent)) + i + 1
            near = near[(sketch[near] == sketch[i]).mean(axis=1) >= least]
            found[near] = True
            found[i] |= len(near) > 0
        return held.filter(pa.array(found))

    return cells.groupBy("cell").applyInArrow(promising, "cell long, key long, part long, n long, sketch binary")


def _links(cells: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links between sets of a cell that connect all those similar enough."""
    least = least_agreement(percent)

    def link(held: pa.Table) -> pa.Table:
        n, part, sketch = held["n"].to_numpy(), held["part"].to_numpy().copy(), _sketch_array(held["sketch"])
        keys, sets = held["key"].to_numpy(), [np.frombuffer(b, np.uint64) for b in held["hashes"].to_pylist()]
        pairs = []
        for i in range(len(n)):
            near = np.flatnonzero((part[i + 1:] != part[i]) & _alike(n[i + 1:], n[i], percent)) + i + 1
            agreement = (sketch[near] == sketch[i]).mean(axis=1)
            # The likeliest first, as one link spares the other members of its group.
            near = near[np.argsort(-agreement, kind="stable")][:np.count_nonzero(agreement >= least)]
            while len(near):
                some, near = near[:64], near[64:]
                shared = np.add.reduceat(_contained(np.concatenate([sets[j] for j in some]), sets[i]), np.cumsum(n[some]) - n[some])
                for j in some[100 * shared >= percent * (n[i] + n[some] - shared)].tolist():
                    if part[i] != part[j]:
                        pairs.append((keys[i], keys[j]))
                        part[part == part[j]] = part[i]
                near = near[part[near] != part[i]]
        a, b = zip(*pairs, strict=True) if pairs else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return cells.join(full, "key").groupBy("cell").applyInArrow(link, "a long, b long")


def shingle_groups(docs: DataFrame, percent: int = 85, shingle_words: int = 3) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Documents are linked when their sets of shingles share at least ``percent`` in
    100 of their union; component_id is the smallest doc_id that links reach, and
    that document is kept. Letters A-Z count as lower case. NULL, empty and blank
    texts have no shingles and stay alone. Each repeated row is returned; a row
    without doc_id takes part but never names a group. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    every = saved(shingle_sets(docs, shingle_words).drop("hashes"), "shingle-sets")
    sets = saved(every.where("n > 0").groupBy("key").agg(F.min(F.coalesce("doc_id", F.lit(_NO_ID))).alias("first"),
                                                        F.first(F.struct("n", "tokens", "sketch")).alias("_s"))
                 .select("key", "first", "_s.*"), "different-sets")
    nodes = _roots(sets)
    heads = saved(nodes.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min(F.struct("first", "key", "n", "sketch")).alias("head"))
                  .where("size > 1").drop("size"), "node-heads")
    members = saved(nodes.join(heads, "node"), "node-members")
    can_be = 100 * F.least("n", "head.n") >= percent * F.greatest("n", "head.n")
    to_head = (members.where((F.col("key") != F.col("head.key")) & can_be)
               .where(_agreement(F.col("sketch"), F.col("head.sketch")) >= least_agreement(percent))
               .select(F.col("head.key").alias("a"), F.col("key").alias("b")).distinct())
    pairs = saved(to_head, "pairs-with-heads")
    full = _full_sets(docs, sets, pairs.select(F.explode(F.array("a", "b")).alias("key")), shingle_words)
    links = saved(_confirmed(pairs, full, percent), "links-to-heads")
    linked = connected_components(links, "a", "b").select(F.col("node").alias("key"), F.col("component").alias("part"))
    open_members = (members.drop("head").join(linked, "key", "left").withColumn("part", F.coalesce("part", "key")))
    cells = saved(_promising(_compared_nodes(open_members, percent), percent), "promising-members")
    full = _full_sets(docs, sets, cells.select("key"), shingle_words)
    links = links.unionAll(saved(_links(cells, full, percent), "links-in-nodes"))
    parts = connected_components(links, "a", "b").withColumnRenamed("node", "key")
    smallest = parts.join(sets.select("key", "first"), "key").groupBy("component").agg(F.min("first").alias("component_id"))
    named = parts.join(smallest, "component").select("key", "component_id")
    groups = saved(sets.join(named, "key", "left").select(
        "key", F.nullif(F.coalesce("component_id", "first"), F.lit(_NO_ID)).alias("component_id")), "shingle-groups")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (every.select("doc_id", "n", "key").join(broadcast_if_small(groups), "key", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
