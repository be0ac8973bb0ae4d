"""Toxicity by a classifier chain.

Categories are predicted one after the other by linear models over the words of
the whole text. Each model also sees the probabilities of the categories before
it. In training these come from models that did not see the document
(out-of-fold), as they will for new text.

The models are fitted on a bounded sample of labelled documents; every document
is scored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import text_bytes

MOST_LABELLED = 10_000
FOLDS = 5
THRESHOLD = 0.4
# Words in fewer sample documents than this say too little.
LEAST_DOCUMENTS = 3
MOST_WORDS = 200_000
# So many documents are judged at once; the word lists of more would take much memory.
AT_ONCE = 1024
_LETTERS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


def word_codes(text: bytes) -> np.ndarray:
    """CRC-32 of each different word; ASCII letters in lower case, other ASCII characters separate words."""
    return np.array(list(map(zlib.crc32, set(text.lower().translate(_LETTERS).split()))), np.uint32)


@dataclass
class Sparse:
    """Documents as lists of word numbers: entry i says that document rows[i] holds word cols[i]."""

    rows: np.ndarray
    cols: np.ndarray
    n_rows: int
    n_cols: int

    def select(self, keep: np.ndarray) -> Sparse:
        number = np.cumsum(keep) - 1
        entry = keep[self.rows]
        return Sparse(number[self.rows[entry]], self.cols[entry], int(keep.sum()), self.n_cols)


@dataclass
class Linear:
    """Logistic model over words and a few dense inputs."""

    words: np.ndarray
    dense: np.ndarray
    bias: float

    def logits(self, sparse: Sparse, dense: np.ndarray) -> np.ndarray:
        return np.bincount(sparse.rows, self.words[sparse.cols], sparse.n_rows) + dense @ self.dense + self.bias


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def word_evidence(sparse: Sparse, target: np.ndarray) -> np.ndarray:
    """Signed square of each word's log ratio between its shares of positive and other documents.

    Words with little to say, below a factor of e, get 0.
    """
    positive = np.bincount(sparse.cols, target[sparse.rows], sparse.n_cols) + 1
    other = np.bincount(sparse.cols, 1 - target[sparse.rows], sparse.n_cols) + 1
    ratio = np.log(positive / (target.sum() + 2)) - np.log(other / ((1 - target).sum() + 2))
    return np.where(np.abs(ratio) >= 1, np.sign(ratio) * ratio ** 2, 0.0)


def fit_linear(sparse: Sparse, dense: np.ndarray, target: np.ndarray, steps: int = 120, rate: float = 0.15,
               decay: float = 1e-3) -> Linear:
    """Minimise the logistic loss with weight decay by Adam over the whole sample.

    Words enter scaled by their evidence, so that the decay holds back chance
    words of single documents and not the telling ones.
    """
    evidence, n = word_evidence(sparse, target), sparse.n_cols
    used = evidence[sparse.cols] != 0
    rows, cols = sparse.rows[used], sparse.cols[used]
    values = evidence[cols]
    weights = np.zeros(n + dense.shape[1] + 1)
    share = (target.sum() + 1) / (len(target) + 2)
    weights[-1] = np.log(share / (1 - share))
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        logits = np.bincount(rows, values * weights[cols], sparse.n_rows) + dense @ weights[n:-1] + weights[-1]
        error = (sigmoid(logits) - target) / max(1, len(target))
        slope = np.concatenate([np.bincount(cols, values * error[rows], n), error @ dense, [error.sum()]])
        slope[:-1] += decay * weights[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        weights = weights - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return Linear(weights[:n] * evidence, weights[n:-1], float(weights[-1]))


@dataclass
class Chain:
    """Linear models in the order of their categories, over one vocabulary of word codes."""

    vocabulary: np.ndarray
    categories: list[str]
    models: list[Linear]

    def sparse(self, codes: list[np.ndarray]) -> Sparse:
        return to_sparse(codes, self.vocabulary)

    def probabilities(self, codes: list[np.ndarray]) -> np.ndarray:
        """One row per document, one column per category."""
        sparse, known = self.sparse(codes), np.zeros((len(codes), 0))
        for model in self.models:
            known = np.column_stack([known, sigmoid(model.logits(sparse, known))])
        return known

    def judge(self, texts: pa.Array) -> np.ndarray:
        """The same for a column of texts."""
        parts = [self.probabilities([word_codes(text) for text in text_bytes(texts.slice(start, AT_ONCE))])
                 for start in range(0, max(1, len(texts)), AT_ONCE)]
        return np.concatenate(parts)


def to_sparse(codes: list[np.ndarray], vocabulary: np.ndarray) -> Sparse:
    rows = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    flat = np.concatenate([np.empty(0, np.uint32), *codes])
    at = np.minimum(np.searchsorted(vocabulary, flat), max(0, len(vocabulary) - 1))
    known = vocabulary[at] == flat if len(vocabulary) else np.zeros(len(flat), bool)
    return Sparse(rows[known], at[known], len(codes), len(vocabulary))


def fit_chain(codes: list[np.ndarray], labels: np.ndarray, categories: list[str], folds: int = FOLDS) -> Chain:
    """Fit the categories in order; ``labels`` has a column of 0 and 1 for each."""
    words, documents = np.unique(np.concatenate([np.empty(0, np.uint32), *codes]), return_counts=True)
    common = np.argsort(-documents, kind="stable")[:MOST_WORDS]
    vocabulary = np.sort(words[common[documents[common] >= min(LEAST_DOCUMENTS, max(1, len(codes) // 20))]])
    sparse, fold = to_sparse(codes, vocabulary), np.arange(len(codes)) % folds
    known, models = np.zeros((len(codes), 0)), []
    for j in range(len(categories)):
        target = labels[:, j].astype(float)
        models.append(fit_linear(sparse, known, target))
        if j + 1 < len(categories):
            unseen = np.zeros(len(codes))
            for k in range(folds):
                out = fold == k
                model = fit_linear(sparse.select(~out), known[~out], target[~out])
                unseen[out] = sigmoid(model.logits(sparse.select(out), known[out]))
            known = np.column_stack([known, unseen])
    return Chain(vocabulary, categories, models)


def harm_labels(labels: DataFrame) -> DataFrame:
    """Categories in the order of the chain: junk (low quality), then toxic."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")


def train_chain(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Chain:
    """Fit a chain on up to about ``most`` labelled documents, drawn by a hash of doc_id.

    ``labels`` has doc_id and one 0/1 column per category; rows with a NULL are
    left out, and a repeated doc_id counts once.
    """
    categories = [name for name in labels.columns if name != "doc_id"]
    whole = labels.dropna().groupBy("doc_id").agg(*(F.max(c).cast("double").alias(c) for c in categories))
    share = min(1.0, most / max(1, whole.count()))
    drawn = whole.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.lit(1_000_003 * share))

    @F.arrow_udf("binary")
    def codes(column: pa.Array) -> pa.Array:
        return pa.array([word_codes(text).tobytes() for text in text_bytes(column)], pa.binary())

    sample = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
              .select("doc_id", codes("text").alias("codes"), F.array(*categories).alias("y")).toArrow().sort_by("doc_id"))
    y = np.array(sample["y"].to_pylist(), float).reshape(sample.num_rows, len(categories))
    return fit_chain([np.frombuffer(c, np.uint32) for c in sample["codes"].to_pylist()], y, categories)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                   most: int = MOST_LABELLED) -> DataFrame:
    """doc_id, ``p_<category>`` for each category, and ``toxic``: whether the last one reaches the threshold.

    NULL and empty texts have no words and get the base rates. Each repeated row
    is returned; other columns are not read.
    """
    chain = docs.sparkSession.sparkContext.broadcast(train_chain(docs, labels, most))
    names = [f"p_{name}" for name in chain.value.categories]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = chain.value.judge(batch[1])
            yield pa.RecordBatch.from_arrays(
                [batch[0], *(pa.array(column) for column in found.T), pa.array(found[:, -1] >= threshold)],
                ["doc_id", *names, "toxic"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(score, ", ".join(["doc_id long", *(f"{name} double" for name in names), "toxic boolean"])))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, most: int = MOST_LABELLED) -> DataFrame:
    """The documents that the chain does not call toxic, with all their columns."""
    chain = docs.sparkSession.sparkContext.broadcast(train_chain(docs, labels, most))

    @F.arrow_udf("boolean")
    def toxic(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(chain.value.judge(batch)[:, -1] >= threshold)

    return docs.where(~toxic.asNondeterministic()("text"))
