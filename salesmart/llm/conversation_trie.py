"""Conversations as a trie of shared beginnings: what a prefix cache would save.

Conversations are sorted by their turns and cut into shards. A shard's trie is
encoded as balanced parentheses: the closing parenthesis of a node delimits its
subtree, the leaf pairs before and after give its leaves, and running totals over
the nodes give its savings. A node that other shards may share lies on the path to
the shard's first or last conversation, its spine. Spines carry partial sums, which
are merged afterwards; all other nodes are complete. So shards can be cut anywhere,
also inside a large group of equal conversations.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.parentheses import Parentheses
from salesmart.llm.text import broadcast_if_small, saved, word_count

SHARD_TURNS = 1 << 20
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
# Set for spine nodes only: their path, the words of their last turn, and the ids of conversations that end there.
SPINE = "path binary, parent_path binary, part long, words long, ends binary"
_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
_SCHEMA = pa.schema([(name, _TYPES[kind]) for name, kind in (c.split() for c in f"{NODE}, {SPINE}".split(", "))])


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and its turns (role, text) in order.

    Rows without a turn number come first; equal numbers are ordered by role and
    text. A NULL role or text counts as empty. Rows without conv_id are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    kept = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(kept.alias("turns"))


class Shard:
    """The trie of some conversations, sorted by their turns; node 0 is the root."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray, words: np.ndarray):
        self.ids, self.lengths, self.codes, n = ids, lengths, codes, len(ids)
        self.starts = np.cumsum(lengths) - lengths
        conv = np.repeat(np.arange(n), lengths)
        place = np.arange(len(codes)) - self.starts[conv]
        before = np.maximum(conv - 1, 0)
        other = np.minimum(self.starts[before] + place, len(codes) - 1)
        same = (conv > 0) & (place < lengths[before]) & (codes == codes[other])
        shared = np.zeros(n, np.int64)
        shared[lengths > 0] = np.minimum.reduceat(np.where(same, lengths[conv], place), self.starts[lengths > 0]) if len(codes) else 0
        # A turn beyond what the conversation shares with the one before it is a new node.
        new = place >= shared[conv]
        self.first = np.append(0, conv[new])
        self.depth = np.append(0, place[new] + 1)
        self.words = np.append(0, words[new])
        closing = np.append(0, lengths[:-1]) - shared
        opening = lengths - shared
        runs = np.concatenate([[1], np.stack([closing, opening], axis=1).ravel(), [lengths[-1] + 1]])
        kinds = np.concatenate([[1], np.tile([0, 1], n), [0]]).astype(np.uint8)
        bits = np.repeat(kinds, runs)
        begins = 1 + np.cumsum(closing + opening) - opening
        opens = np.flatnonzero(bits)
        closes = Parentheses(bits).find_close(opens)
        self.size = (closes - opens + 1) // 2
        self.leaf = bits[opens + 1] == 0
        # Conversations from the node's first one up to the one that closes it.
        until = np.searchsorted(begins, closes, side="right")
        self.n = until - self.first
        ranges = np.stack([self.first, until], axis=1).ravel()
        self.smallest = np.minimum.reduceat(np.append(ids, np.iinfo(np.int64).max), ranges)[::2]
        self._keys = np.sort(self.depth * len(opens) + np.arange(len(opens)))
        self.parent = np.append(-1, self._latest(self.depth[1:] - 1, np.arange(1, len(opens))))
        self.end = self._latest(lengths, 1 + np.cumsum(opening))

    def _latest(self, depth: np.ndarray, below: np.ndarray) -> np.ndarray:
        """The last node of a depth among those numbered below a bound."""
        n = len(self.depth)
        return self._keys[np.searchsorted(self._keys, depth * n + below) - 1] % n

    def _subtree(self, value: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(value))
        at = np.arange(len(value))
        return total[at + self.size] - total[at]

    def _spine(self) -> dict[int, tuple[bytes, bytes | None]]:
        """Nodes on the way to the first and the last conversation, with their path and their parent's."""
        paths = {}
        for i in (0, len(self.ids) - 1):
            node, nodes = int(self.end[i]), []
            while node >= 0:
                nodes.append(node)
                node = int(self.parent[node])
            digest = hashlib.blake2b(digest_size=16)
            above = None
            for d, node in enumerate(reversed(nodes)):
                if d:
                    digest.update(self.codes[self.starts[i] + d - 1].tobytes())
                paths[node] = digest.digest(), above
                above = digest.digest()
        return paths

    def rows(self, part: int) -> pa.RecordBatch:
        """All nodes; those of the spine leave out what several shards would count twice."""
        spine = self._spine()
        inner = np.ones(len(self.n), bool)
        inner[list(spine)] = False
        children = np.bincount(self.parent[inner], minlength=len(self.n))
        savings = self._subtree((self.n - inner) * self.words)
        leaves = self._subtree(self.leaf & inner)
        above = np.where(inner[self.parent], self.smallest[self.parent], -1)
        ends, joined = np.full(len(self.n), hashlib.sha256().hexdigest(), object), {}
        groups = np.append(np.flatnonzero(np.diff(self.end, prepend=-1)), len(self.ids)).tolist()
        for a, b in zip(groups, groups[1:], strict=False):
            ids, node = ",".join(map(str, self.ids[a:b].tolist())).encode(), int(self.end[a])
            ends[node] = hashlib.sha256(ids).hexdigest()
            if node in spine:
                joined[node] = ids
        path, parent_path = np.full(len(self.n), None, object), np.full(len(self.n), None, object)
        for node, (own, _) in spine.items():
            path[node] = own
        for node in np.flatnonzero(~inner[self.parent] | ~inner).tolist():
            parent_path[node] = spine[node][1] if node in spine else spine[int(self.parent[node])][0]
        columns = [self.smallest, self.depth, pa.array(above, mask=~inner | ~inner[self.parent]), self.n, children, leaves, savings,
                   ends, path, parent_path, np.full(len(self.n), part), self.words, [joined.get(i) for i in range(len(self.n))]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) if not isinstance(c, pa.Array) else c.cast(t)
                                           for c, t in zip(columns, _SCHEMA.types, strict=True)], schema=_SCHEMA)


def _shard_rows(shard_turns: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, turns, part = [], 0, TaskContext.get().partitionId() << 32

    def flush() -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting).combine_chunks()
        codes, words = (table[name].combine_chunks() for name in ("codes", "words"))
        lengths = np.diff(codes.offsets.to_numpy()).astype(np.int64)
        return Shard(table["conv_id"].to_numpy(), lengths, codes.flatten().to_numpy(), words.flatten().to_numpy()).rows(part)

    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            turns += len(batch["codes"].flatten()) + batch.num_rows
        if turns >= shard_turns:
            yield flush()
            waiting, turns, part = [], 0, part + 1
    if waiting:
        yield flush()


def _merge_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the rows of each spine node; they arrive together, in the order of the shards."""
    node, digest, some = None, None, False

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends_sha256": digest.hexdigest(), "ends": None}], _SCHEMA)

    for batch in batches:
        for row in batch.to_pylist():
            if node is None or row["path"] != node["path"]:
                if node:
                    yield done()
                node, digest, some = row, hashlib.sha256(), False
            else:
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[name] += row[name]
            if row["ends"]:
                digest.update(b"," * some + row["ends"])
                some = True
    if node:
        yield done()


def _merge_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the spine nodes with what lies on spines below them; the deepest come first."""
    below: dict[bytes, list[int]] = defaultdict(lambda: [0, 0, 0])
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            children, leaves, words = below.pop(row["path"], (0, 0, 0))
            row["n_children"] += children
            leaves += row["n_children"] == 0
            words += row["words"]
            row["n_leaves"] += leaves
            row["saved_tokens"] -= words
            if row["parent_path"] is not None:
                for i, value in enumerate((1, leaves, words)):
                    below[row["parent_path"]][i] += value
        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)


def conversation_nodes(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct beginning of conversations (conv_id, turns array<struct<role, text>>).

    conv_id: the smallest conversation that starts so. depth: its number of turns,
    0 for the root. n_convs: conversations that start so. n_children, n_leaves: next
    turns, and beginnings in the subtree that nothing continues. saved_tokens: words
    that need no second pass when shared turns are processed once, over the subtree.
    ends_sha256: digest of the ids, ascending and joined by commas, of the
    conversations that end here.

    Conversations without turns, and NULL turns, end at the root. A repeated conv_id
    counts each time. No conversations give no rows. Other columns are not read.
    """
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    coded = saved(conversations.select(
        F.col("conv_id").cast("long"), F.transform(turns, lambda t: F.xxhash64(t["role"], t["text"])).alias("codes"),
        F.transform(turns, lambda t: word_count(t["text"])).alias("words")), "conversation-turns")
    shards = int(coded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nodes = saved(coded.repartitionByRange(shards, "codes", "conv_id").sortWithinPartitions("codes", "conv_id")
                  .mapInArrow(lambda batches: _shard_rows(shard_turns, batches), f"{NODE}, {SPINE}"), "conversation-nodes")
    paths = (nodes.where(F.col("path").isNotNull()).repartition("path").sortWithinPartitions("path", "part")
             .mapInArrow(_merge_paths, f"{NODE}, {SPINE}"))
    # A few rows per shard, whatever the number of conversations in it.
    spine = saved(paths.repartition(1).sortWithinPartitions(F.col("depth").desc()).mapInArrow(_merge_spines, f"{NODE}, {SPINE}"),
                  "conversation-spines")
    above = broadcast_if_small(spine.select(F.col("path").alias("_path"), F.col("conv_id").alias("_above")))
    every = nodes.where(F.col("path").isNull()).unionAll(spine)
    return (every.join(above, F.col("parent_path") == F.col("_path"), "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above")).select(*(c.split()[0] for c in NODE.split(", "))))
