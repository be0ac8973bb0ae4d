from __future__ import annotations

import random
import re
from itertools import permutations

from salesmart.llm.filter_audit import audit_filters

from .conftest import SCHEMA, prose

LABELS = "doc_id long, quality int, toxic int"


def failed(text: str) -> set[str]:
    words = text.encode().split()
    return {letter for letter, fails in [
        ("A", len(words) < 50), ("B", 100 * len(set(words)) < 65 * len(words)),
        ("C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)), ("D", bool(set(text) & set("#$%&*|")))] if fails}


def audit_one_by_one(rows: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    """Run every order of the filters over the documents."""
    docs = []
    for doc_id, text, _, source, *_ in rows:
        fails = failed(text or "")
        if any((other[1] or "") == (text or "") and other[0] < doc_id for other in rows):
            fails.add("E")
        docs.append((source or "", fails, *labels.get(doc_id, (0, 0))))
    found = {}
    for part in {d[0] for d in docs}:
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            for step, letter in enumerate(order, 1):
                all_fail = sum(letter in d[1] for d in docs if d[0] == part)
                gone = [d for d in left if letter in d[1]]
                left = [d for d in left if letter not in d[1]]
                total[letter] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), all_fail - len(gone), sum(d[1] == {letter} for d in docs if d[0] == part),
                    sum(d[2] == 1 for d in gone), sum(d[3] == 1 for d in gone), letter]
        for key in found:
            if key[0] == part:
                found[key][-1] = total[found[key][-1]]
    return {key: tuple(value) for key, value in found.items()}


def test_every_order_against_running_it(spark, rows):
    rng = random.Random(4)
    many = [prose(1, 60) + " #", "Some CAPITALS HERE", "a b " * 40, prose(2, 80), prose(3, 49), prose(3, 50) + " x"]
    rows = rows + [(100 + i, rng.choice(many), "en", rng.choice([None, "", "s1", "s9"]), None) for i in range(60)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 160, 2)}
    # Columns with clashing names, made up for the test.
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], SCHEMA + ", part long, good long").repartition(4)
    marks = spark.createDataFrame([(k, *v, "x") for k, v in labels.items()], LABELS + ", text string")
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(docs, marks).collect()}
    expected = audit_one_by_one(rows, labels)
    assert len(got) == len(expected) == 600 * len({r[3] or "" for r in rows})
    assert got == expected


def test_rows_without_id_and_no_rows(spark, no_docs):
    marks = spark.createDataFrame([], LABELS)
    assert audit_filters(no_docs, marks).count() == 0
    docs = spark.createDataFrame([(None, "x", None, "s", None), (5, "x", None, "s", None), (None, "y", None, "s", None)], SCHEMA)
    first = audit_filters(docs, marks).where("filter_order = 'EABCD' and step = 1").first()
    assert (first.kept, first.removed) == (2, 1)
