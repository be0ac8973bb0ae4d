"""Text quality by positive-unlabelled learning.

Good documents are marked, bad ones are not reliably: everything else is
unlabelled and holds both. With the share of good documents (the class prior)
the risk of calling a bad document good can still be estimated: the unlabelled
documents' risk minus the part that good ones contribute. That estimate can
turn negative when a model overfits, so it is held at zero or above.

The model is a small network over measures of a text's surface, fitted on a
bounded sample; every document is scored.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import fold, text_bytes
from salesmart.llm.toxicity import sigmoid

MOST_POSITIVE = MOST_UNLABELLED = 20_000
FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.3
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_PAUSES = b".,;:?'\"-()"
_SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in _PAUSES)


def surface(text: bytes) -> list[float]:
    """Measures of a whole text; all are shares or logarithms, 0 for an empty text."""
    words, size = text.split(), max(1, len(text))
    n = max(1, len(words))
    lines = [line for line in text.split(b"\n") if line]
    return [np.log1p(len(words)),
            (size - len(text.translate(None, _UPPER))) / size if text else 0.0,
            (size - len(text.translate(None, _DIGITS))) / size if text else 0.0,
            (len(text) - len(text.translate(None, _PAUSES))) / n,
            min(3.0, (len(text) - len(text.translate(None, _SYMBOLS))) / n),
            min(40.0, len(text) / n) / 10,
            len(set(words)) / n,
            len(set(words)) / n * np.log1p(n),
            sum(map(operator.eq, words, words[1:])) / n,
            len(set(lines)) / max(1, len(lines))]


@dataclass
class Network:
    """One hidden layer over standardised measures; the output is the logit of being good."""

    mean: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]

    def scores(self, measures: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return sigmoid(np.tanh(np.clip((measures - self.mean) / self.spread, -8, 8) @ a + b) @ c + d)


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 24,
                            steps: int = 600, rate: float = 0.02, decay: float = 1e-4, seed: int = 3) -> Network:
    """Minimise the non-negative unbiased logistic risk.

    When the estimated risk on bad documents falls below zero, the step follows
    the opposite slope of that part alone, which takes the overfit back.
    """
    rng, both = np.random.default_rng(seed), np.concatenate([positive, unlabelled])
    mean, spread = both.mean(axis=0), both.std(axis=0) + 1e-6
    x = np.clip((both - mean) / spread, -8, 8)
    n, m = len(positive), len(unlabelled)
    weights = [rng.normal(size=(x.shape[1], hidden)) / np.sqrt(x.shape[1]), np.zeros(hidden),
               rng.normal(size=hidden) / np.sqrt(hidden), np.array(np.log(prior / (1 - prior)))]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    good = np.concatenate([np.full(n, prior / n), np.zeros(m)])
    bad = np.concatenate([np.full(n, -prior / n), np.full(m, 1 / m)])
    for step in range(1, steps + 1):
        a, b, c, d = weights
        inner = np.tanh(x @ a + b)
        logit = inner @ c + d
        p = sigmoid(logit)
        # Slopes by logit: log(1 + exp(-z)) for good documents, log(1 + exp(z)) for bad ones.
        slope = good * (p - 1) + bad * p if bad @ np.logaddexp(0, logit) >= 0 else -bad * p
        back = np.outer(slope, c) * (1 - inner ** 2)
        for i, g in enumerate((x.T @ back + decay * a, back.sum(axis=0), inner.T @ slope + decay * c, slope.sum())):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g ** 2
            weights[i] = weights[i] - rate * first[i] / (1 - 0.9 ** step) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return Network(mean, spread, weights)


def _drawn(key: Column, share: float) -> Column:
    return F.pmod(F.xxhash64(F.lit("quality"), key), F.lit(1_000_003)) < F.lit(1_000_003 * min(1.0, share))


def train_quality(docs: DataFrame, labels: DataFrame, most_positive: int = MOST_POSITIVE,
                  most_unlabelled: int = MOST_UNLABELLED) -> Network:
    """Fit on up to about ``most_positive`` documents with quality 1 and ``most_unlabelled`` others.

    Labels are used only outside the held-out fold. Their share of quality 1 is
    the estimate of the class prior; rows with quality 0 are not used otherwise.
    """
    seen = labels.where((fold(F.col("doc_id"), FOLDS) != HELD_OUT) & F.col("quality").isNotNull())
    seen = seen.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    count = seen.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("quality"), F.lit(0)).alias("good")).first()
    prior = (count["good"] + 1) / (count["n"] + 2)
    trusted = seen.where((F.col("quality") == 1) & _drawn(F.col("doc_id"), most_positive / max(1, count["good"])))

    @F.arrow_udf("array<double>")
    def measures(column: pa.Array) -> pa.Array:
        return pa.array([surface(text) for text in text_bytes(column)], pa.list_(pa.float64()))

    def measured(rows: DataFrame) -> np.ndarray:
        table = rows.select("doc_id", measures("text").alias("m")).toArrow().sort_by("doc_id")
        return np.array(table["m"].to_pylist(), float).reshape(table.num_rows, len(surface(b"")))

    texts = docs.select("doc_id", "text")
    positive = measured(texts.join(F.broadcast(trusted.select("doc_id")), "doc_id"))
    unlabelled = measured(texts.where(_drawn(F.col("doc_id"), most_unlabelled / max(1, docs.count()))))
    nothing = np.array([surface(b"")])
    return fit_positive_unlabelled(positive if len(positive) else nothing, unlabelled if len(unlabelled) else nothing, prior)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD,
                  most_positive: int = MOST_POSITIVE, most_unlabelled: int = MOST_UNLABELLED) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from the threshold up) for every document.

    NULL texts count as empty. Each repeated row is scored; the score depends on
    the text alone.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_quality(docs, labels, most_positive, most_unlabelled))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            measures = np.array([surface(text) for text in text_bytes(batch)], float).reshape(len(batch), -1)
            yield pa.array(model.value.scores(measures) if len(batch) else [], pa.float64())

    held_out = F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False))
    return (docs.select("doc_id", held_out.alias("held_out"), score.asNondeterministic()("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
