from __future__ import annotations

import itertools
import random

import pytest

from salesmart.llm import chosen_path
from salesmart.llm.chosen_path import shingle_groups

from .conftest import SCHEMA, prose


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()


def groups_by_pairs(rows: list[tuple]) -> dict[int, tuple]:
    """Compare all pairs of full sets; doc_id: (shingles, smallest reachable doc_id)."""
    sets = {row[0]: shingles(row[1]) for row in rows}
    links = [(a, b) for (a, x), (b, y) in itertools.combinations(sets.items(), 2)
             if x and y and 100 * len(x & y) >= 85 * len(x | y)]
    name, changed = {d: d for d in sets}, True
    while changed:
        changed = False
        for a, b in links:
            if name[a] != name[b]:
                name[a] = name[b] = min(name[a], name[b])
                changed = True
    return {d: (len(sets[d]), name[d]) for d in sets}


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10_000)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def family_rows(rows) -> list[tuple]:
    """Chains and stars of edited texts around the similarity looked for, next to a shared passage."""
    rng, texts = random.Random(9), []
    for family in range(12):
        text = prose(500 + family, rng.choice([60, 120, 400]))
        for _ in range(25):
            text = text if rng.random() < 0.6 else texts[-1] if texts else text
            texts.append(edited(rng, text, max(1, round(len(text.split()) * rng.choice([0.01, 0.02, 0.03, 0.05])))))
    passage = prose(1, 80)
    texts += [f"{passage} {prose(900 + i, rng.choice([10, 15, 20, 60]))}" for i in range(60)]
    rng.shuffle(texts)
    return rows + [(1000 + i, text, "en", "s", None) for i, text in enumerate(texts)]


@pytest.mark.parametrize("node_sets", [1024, 8])
def test_groups_against_all_pairs(spark, family_rows, monkeypatch, node_sets):
    monkeypatch.setattr(chosen_path, "NODE_SETS", node_sets)
    expected = groups_by_pairs(family_rows)
    assert len({name for _, name in expected.values()}) < len(expected) - 150
    docs = spark.createDataFrame([(*row, 1, 2) for row in family_rows], SCHEMA + ", key long, part long").repartition(4)
    got = shingle_groups(docs).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted((row[0], *expected[row[0]]) for row in family_rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_rows_without_id_and_no_rows(spark, no_docs):
    assert shingle_groups(no_docs).count() == 0
    docs = spark.createDataFrame([(None, "a b c", None, None, None), (4, "A b  c", None, None, None),
                                  (None, "x y", None, None, None), (None, None, None, None, None)], SCHEMA)
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in shingle_groups(docs).collect()}
    assert got == {(None, 1, 4, True), (4, 1, 4, True), (None, 1, None, True), (None, 0, None, True)}
