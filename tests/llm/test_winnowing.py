from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from salesmart.llm import winnowing
from salesmart.llm.winnowing import compare_with_next, gram_hashes, winnow
from tests.llm.conftest import prose


def by_window(text: str, gram: int, window: int) -> list[tuple[int, int]]:
    """Kept (position, hash) by looking at every window."""
    if not text:
        return []
    codes = winnowing.np.array([ord(c) for c in text], "uint64")
    hashes = gram_hashes(codes, min(gram, len(text))).tolist()
    window = min(window, len(hashes))
    kept = set()
    for start in range(len(hashes) - window + 1):
        part = hashes[start:start + window]
        position = start + max(i for i, h in enumerate(part) if h == min(part))
        kept.add((position, hashes[position]))
    return sorted(kept)


@given(st.text("ab é", max_size=90), st.integers(1, 6), st.integers(1, 9))
def test_equals_window_by_window(text, gram, window):
    found = winnow(text, gram, window)
    assert list(zip(found.positions.tolist(), found.hashes.tolist(), strict=True)) == by_window(text, gram, window)


def test_long_texts_are_hashed_in_stretches(monkeypatch):
    text = prose(1, 3000)
    whole = winnow(text).text()
    monkeypatch.setattr(winnowing, "STRETCH", 1000)
    winnowing._powers.cache_clear()
    assert winnow(text).text() == whole
    winnowing._powers.cache_clear()


def test_shared_passage_is_always_found():
    passage = prose(9, 40)[:winnowing.GRAM + winnowing.WINDOW - 1]
    for seed in range(20):
        a, b = (winnow(prose(s, 50 + seed) + passage + prose(s + 1, 60)) for s in (seed, seed + 100))
        assert set(a.hashes.tolist()) & set(b.hashes.tolist())


def test_half_edited_short_texts_are_alike():
    for length in range(2 * winnowing.GRAM - 1, 200):
        for seed in range(5):
            text = prose(seed, 60)[:length]
            for following in (prose(seed + 50, 60), "", "short"):
                assert winnow(text).likeness(winnow(winnowing.edited(text, following))) > 0


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_compare_with_next(spark, docs, rows, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = [r.asDict() for r in compare_with_next(docs).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    order = sorted(rows, key=lambda r: -r[0])
    expected = []
    for (doc_id, text, *_), (_, after, *_) in zip(order, order[1:] + order[:1], strict=True):
        text, after = text or "", after or ""
        half = len(text) // 2
        changed = text[:len(text) - half] + after[:half]
        prints = [winnow(t) for t in (text, changed, after)]
        expected.append({"doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(changed.encode()).hexdigest(),
                         "fingerprint": prints[0].text(), "edited_fingerprint": prints[1].text(),
                         "near_edited": prints[0].likeness(prints[1]), "near_next": prints[0].likeness(prints[2])})
    key = lambda r: (r["doc_id"], r["edited_sha256"])
    assert sorted(found, key=key) == sorted(expected, key=key)


def test_no_and_single_documents(spark, no_docs):
    assert compare_with_next(no_docs).count() == 0
    only = compare_with_next(spark.createDataFrame([(None, "abcd")], "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["n_chars"], r["near_next"]) for r in only] == [(None, 4, 1.0)]
