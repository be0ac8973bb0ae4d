from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from salesmart.llm.conversation_trie import conversation_nodes, gather_turns
from salesmart.llm.parentheses import Parentheses

CONVERSATIONS = "conv_id long, turns array<struct<role:string,text:string>>, depth string, path int"


def nodes_by_prefix(conversations: list[tuple[int, list]]) -> list[tuple]:
    """Every beginning with its members, looked up one by one."""
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations:
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    children: dict[tuple, int] = {}
    for path in members:
        if path:
            children[path[:-1]] = children.get(path[:-1], 0) + 1
    found = []
    for path, ids in members.items():
        tree = [p for p in members if p[:len(path)] == path]
        ends = sorted(c for c, turns in conversations if tuple(turns) == path)
        found.append((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), children.get(path, 0),
                      sum(p not in children for p in tree),
                      sum((len(members[p]) - 1) * len(p[-1][1].encode().split()) for p in tree if p),
                      hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(found, key=str)


def test_closing_positions():
    rng = random.Random(3)
    for n in (1, 2, 200, 3000):
        bits, stack, close = [], [], {}
        opened = 0
        while opened < n or stack:
            if opened < n and (not stack or rng.random() < 0.52):
                stack.append(len(bits))
                bits.append(1)
                opened += 1
            else:
                close[stack.pop()] = len(bits)
                bits.append(0)
        opens = np.flatnonzero(bits)
        assert Parentheses(np.array(bits)).find_close(opens).tolist() == [close[o] for o in opens.tolist()]


@pytest.mark.parametrize("shard_turns", [1, 7, 1 << 20])
def test_nodes_against_prefixes(spark, shard_turns):
    rng = random.Random(7)
    # Chat turns made up for the test.
    turns = [("user", "hello there"), ("assistant", "hi"), ("user", ""), ("", "a b c"), ("user", "hi")]
    made = [(i, [rng.choice(turns[:2 + d]) for d in range(rng.choice([0, 1, 2, 3, 3, 9]))]) for i in range(150)]
    made += [(1000 + i, turns) for i in range(60)] + [(2000, turns * 60), (7, turns[:1]), (-5, turns[:2])]
    rng.shuffle(made)
    df = spark.createDataFrame([(*row, "x", 1) for row in made], CONVERSATIONS).repartition(5)
    assert sorted(map(tuple, conversation_nodes(df, shard_turns).collect()), key=str) == nodes_by_prefix(made)


def test_gathering_and_empty_tables(spark):
    # Chat turns made up for the test.
    rows = [(1, 2, "user", "b"), (1, None, None, "first"), (1, 2, "user", "a"), (1, 2, "user", "a"), (None, 1, "user", "x"), (2, 0, "bot", None)]
    schema = "conv_id long, turn long, role string, text string"
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in gather_turns(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: [("", "first"), ("user", "a"), ("user", "a"), ("user", "b")], 2: [("bot", "")]}
    assert conversation_nodes(gather_turns(spark.createDataFrame([], schema))).count() == 0
    only = conversation_nodes(spark.createDataFrame([(4, None, "", 0), (3, [], "", 0)], CONVERSATIONS)).collect()
    assert [tuple(r) for r in only] == nodes_by_prefix([(4, []), (3, [])])
