"""The trained models, judged on documents that they have not learnt from."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm import language_model as lm
from salesmart.llm.quality import score_quality
from salesmart.llm.text import fold
from salesmart.llm.toxicity import drop_toxic, harm_labels, score_toxicity
from tests.llm.conftest import SCHEMA, WORDS, prose
from tests.llm.test_memory import peak_bytes

# Words made up for the test in place of insults.
BAD = ["zorg", "blarf", "snurk"]


@pytest.fixture(scope="module")
def marked(spark):
    """Documents with labels: a fifth are junk (symbols after every word), a fifth toxic."""
    rng, docs, labels = random.Random(5), [], []
    for i in range(900):
        words, junk, toxic = prose(i, rng.randint(15, 120)).split(), i % 5 == 0, i % 5 == 1
        if junk:
            words = [w + "!!" for w in words]
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(BAD).upper() + "!"
            words.append(rng.choice(BAD))
        docs.append((i, " ".join(words), "en", "s", None))
        labels.append((i, int(not junk), int(toxic)))
    odd = [(900, None, None, None, None), (901, "", "en", "s", 0), (902, "a" * 200_000, "en", "s", 0), docs[5]]
    unlabelled = [(5000, None, 1), (901, 1, None)]
    return (spark.createDataFrame(docs + odd, SCHEMA),
            spark.createDataFrame(labels + unlabelled + labels[:3], "doc_id long, quality int, toxic int"))


def test_toxic_documents_are_found(marked):
    docs, labels = marked
    known = labels.where(F.col("doc_id") % 3 != 0)
    found = score_toxicity(docs, harm_labels(known)).collect()
    assert len(found) == docs.count()
    judged = [(r["toxic"], r["doc_id"] % 5 == 1) for r in found if r["doc_id"] % 3 == 0 and r["doc_id"] < 900]
    assert np.mean([a == b for a, b in judged]) > 0.97
    assert all(0 <= r["p_toxic"] <= 1 and 0 <= r["p_junk"] <= 1 for r in found)
    kept = drop_toxic(docs, harm_labels(known))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r["doc_id"] for r in found if not r["toxic"])


def test_quality_on_held_out_documents(marked):
    docs, labels = marked
    found = score_quality(docs, labels)
    assert found.count() == docs.count()
    rows = found.where("doc_id < 900 and held_out").collect()
    assert len(rows) > 100
    assert np.mean([r["predicted"] == int(r["doc_id"] % 5 != 0) for r in rows]) > 0.97
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.3) for r in found.collect())


def test_models_without_documents_or_labels(marked, no_docs):
    docs, labels = marked
    assert score_toxicity(no_docs, harm_labels(labels)).count() == score_quality(no_docs, labels).count() == 0
    assert score_toxicity(docs, harm_labels(labels.limit(0))).count() == score_quality(docs, labels.limit(0)).count() == docs.count()


def test_base_scores_equal_plain_counts(docs, rows, no_docs):
    fold_of = {r["doc_id"]: r["f"] for r in docs.select("doc_id", fold(F.col("doc_id"), 7).alias("f")).collect()}
    tokens = {i: [*(text or "").lower().encode().split(), b"\n"] for i, text, *_ in rows}
    counts: Counter = Counter()
    for row in rows:
        if fold_of[row[0]] != 2:
            counts.update(tokens[row[0]])
    n, v = sum(counts.values()), len(counts)
    for frequent in (8, 1000):
        found = lm.score_documents(docs, frequent=frequent, classes=6).collect()
        assert sorted(r["doc_id"] for r in found) == sorted(row[0] for row in rows)
        for r in found:
            words = tokens[r["doc_id"]]
            assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (fold_of[r["doc_id"]] == 2, len(words), n)
            assert r["n_known"] == sum(counts[w] > 0 for w in words)
            assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
            assert r["score"] < 0
    assert lm.score_documents(no_docs).count() == 0


def test_probabilities_sum_to_one():
    words = {w.encode(): i for i, w in enumerate(WORDS)}
    n = np.arange(len(words), 0, -1)
    counts = lm.Counts(int(n.sum()) + 60, len(words) + 50, 0.7, words, n, 11)
    rare = np.append(n[10:], [1] * 40 + [2] * 10)
    assert (10 ** counts.within_rare(np.append(rare, 0))).sum() == pytest.approx(1)
    assert counts.class_shares().sum() == pytest.approx(1)
    model = lm.LogBilinear.start(counts.class_shares())
    for context in (0, 37, 120):
        assert (10 ** model.log10(np.full(11, context), np.arange(11))).sum() == pytest.approx(1, rel=1e-5)


@pytest.mark.parametrize(("n_contexts", "scale"), [(40, 1), (6000, 1), (6000, 6)])
def test_scores_equal_a_plain_softmax(n_contexts, scale):
    rng, n = np.random.default_rng(1), 90
    model = lm.LogBilinear(*(rng.normal(scale=scale, size=(n, 12)).astype(np.float32) for _ in range(3)), rng.normal(size=n).astype(np.float32))
    contexts, targets = rng.integers(0, n * n, n_contexts), rng.integers(0, n, n_contexts)
    scores = ((model.last[contexts % n] + model.second[contexts // n]) @ model.target.T + model.bias).astype(np.float64)
    scores -= scores.max(axis=1, keepdims=True)
    plain = scores[np.arange(n_contexts), targets] - np.log(np.exp(scores).sum(axis=1))
    assert np.allclose(model.log10(contexts, targets), plain / np.log(10), rtol=1e-4, atol=1e-3)


def test_word_probabilities_in_a_class_sum_to_one():
    rng = np.random.default_rng(3)
    word = np.append(rng.integers(0, 20, 2000), 20)
    # Contexts 0 to 19: the second last class is always 0.
    model = lm.LogBilinear(rng.normal(size=(20, 8)).astype(np.float32), np.zeros((20, 8), np.float32), np.zeros((20, 8)), np.zeros(20))
    learnt = np.arange(2001) < 2000
    counts = lm.Counts(2000, 20, 0.5, {}, np.array([], int), 1)
    # Each word mostly follows its own context; every word is then asked for in context 4.
    context = np.where(rng.random(2001) < 0.8, word % 20, rng.integers(0, 20, 2001))
    asked = [np.concatenate(pair) for pair in ((context, np.full(21, 4)), (word, np.arange(21)), (learnt, np.zeros(21, bool)))]
    found = 10 ** lm.word_scores(model, *asked, counts)[-21:]
    assert found.sum() == pytest.approx(1, rel=1e-4)
    assert found.argmax() == 4


@pytest.mark.parametrize(("classes", "most"), [(6, 0.5), (lm.CLASSES, 0.9)])
def test_model_learns_word_order(spark, classes, most):
    """Held-out texts in which each word decides the next are likelier than under unigrams."""
    follows = dict(zip(WORDS, WORDS[1:] + WORDS[:1], strict=True))
    rows = []
    for i in range(400):
        words = [random.Random(i).choice(WORDS)]
        for _ in range(150):
            words.append(follows[words[-1]])
        rows.append((i, " ".join(words)))
    found = lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string").coalesce(2), classes=classes).where("held_out")
    score, base = found.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > most * base


def test_denominators_of_all_contexts_need_little_more_room_than_themselves():
    n = 1500
    model = lm.LogBilinear.start(np.full(n, 1 / n))
    assert peak_bytes(lambda: model.all_normalisers) < 8 * 4 * n * n
    some = np.array([0, 7, 512 * n - 1, 512 * n, n * n - 1])
    np.testing.assert_allclose(model.all_normalisers[some], model.normaliser(some), rtol=1e-5, atol=1e-5)
