"""Text likelihood under a log-bilinear language model.

The model predicts a word's class from the two words before it: the sum of two
context vectors is compared with every class's vector, and a softmax gives
normalised probabilities. The most frequent words are a class each; the rarer
ones are dealt to classes by a hash, about as many classes as each has words.
Inside such a class the words form groups by frequency. One softmax gives the
group and another the word: each has a vector of its own, and some mass is held
back for words never seen.

Everything is learnt from the whole training part of the corpus. Counts are
summed by Spark. The vectors of the classes are trained in numpy with
noise-contrastive estimation: each task runs over its own part of the texts,
starting from the unigram distribution, and the results are averaged by size.

The occurrences of rarer words are then brought together by class. One task
learns the vectors of a class's words and scores them, so no task needs the
whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import fold, saved, small_batches, text_bytes

FOLDS, HELD_OUT = 7, 2
CLASSES, WIDTH = 1024, 24
FREQUENT = 20_000
NOISE = 64
BATCH = 4096
LEAST_STEPS = 200
# Sums of products of exponentials below this are taken anew, term by term.
SMALL = np.float32(1e-20)
# Up to this many classes the denominators of all contexts are kept, at most 64 MB; beyond, those of a group of texts.
KEPT_CLASSES = 4096
CHUNK_TOKENS = 4_000_000
# No word holds white space, so this one stands for something else.
END = b"\n"


@dataclass
class Counts:
    """Corpus totals, and the frequent words with their counts in descending order.

    The first ``classes - 1`` words are a class each, numbered from 1. ``rare`` has the
    tokens of each class of rarer words; these are class 0 and those from ``classes`` on.
    """

    tokens: int
    distinct: int
    discount: float
    words: dict[bytes, int]
    counts: np.ndarray
    classes: int
    rare: np.ndarray | None = None

    @property
    def rare_classes(self) -> int:
        return 1 if self.rare is None else len(self.rare)

    @property
    def all_classes(self) -> int:
        return self.classes + self.rare_classes - 1

    def rare_class(self, words: Iterable[bytes], n: int) -> np.ndarray:
        """Class of each of ``n`` rarer words."""
        number = np.fromiter(map(crc32, words), np.int64, n) % self.rare_classes
        return np.where(number > 0, self.classes - 1 + number, 0)

    @property
    def rare_tokens(self) -> int:
        return self.tokens - int(self.counts[:self.classes - 1].sum())

    @property
    def rare_words(self) -> int:
        return self.distinct - (self.classes - 1)

    def base(self, count: np.ndarray) -> np.ndarray:
        """log10 of the add-one unigram probability of a word seen ``count`` times."""
        return np.log10((count + 1) / (self.tokens + self.distinct + 1))

    def within_rare(self, count: np.ndarray) -> np.ndarray:
        """log10 probability of a word, whatever its context, given that it is one of the rarer words."""
        held_back = self.discount * self.rare_words + 1
        return np.log10(np.where(count > 0, count - self.discount, held_back) / (self.rare_tokens + 1))

    def class_shares(self) -> np.ndarray:
        """Unigram probability of each class."""
        rare = (np.array([self.rare_tokens]) if self.rare is None else self.rare) + 1 / self.rare_classes
        return np.concatenate([rare[:1], self.counts[:self.classes - 1], rare[1:]]) / (self.tokens + 1)


def add_rows(total: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each value to its row; rows may repeat."""
    # Short numbers are sorted by radix, which is several times faster.
    order = np.argsort(rows.astype(np.uint16) if len(total) <= 1 << 16 else rows, kind="stable")
    ordered = rows[order]
    starts = np.flatnonzero(np.diff(ordered, prepend=-1))
    total[ordered[starts]] += np.add.reduceat(values.take(order, 0), starts)


def batches(sizes: np.ndarray, passes: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Contexts in random order, in groups that hold about ``BATCH`` examples together."""
    for _ in range(passes):
        order = rng.permutation(len(sizes))
        ends = np.cumsum(sizes[order])
        cuts = np.searchsorted(ends, np.arange(BATCH, ends[-1], BATCH), side="right")
        yield from (some for some in np.split(order, cuts) if len(some))


@dataclass
class LogBilinear:
    """Context vectors for the last and the second last class, class vectors and biases."""

    last: np.ndarray
    second: np.ndarray
    target: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, shares: np.ndarray, width: int = WIDTH, seed: int = 5) -> LogBilinear:
        """Random small vectors; with the biases alone the model is the unigram distribution."""
        rng = np.random.default_rng(seed)
        vectors = [rng.normal(scale=0.05, size=(len(shares), width)).astype(np.float32) for _ in range(3)]
        return cls(*vectors, np.log(shares).astype(np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in (self.last, self.second, self.target, self.bias)])

    def like(self, flat: np.ndarray) -> LogBilinear:
        n, width = self.last.shape
        parts = np.split(flat.astype(np.float32), [n * width, 2 * n * width, 3 * n * width])
        return LogBilinear(*(part.reshape(n, width) for part in parts[:3]), parts[3])

    def train(self, contexts: np.ndarray, targets: np.ndarray, weights: np.ndarray, shares: np.ndarray,
              seed: int, rate: float = 0.1) -> None:
        """Noise-contrastive estimation with AdaGrad over weighted examples, in ascending order of context.

        Few different examples are gone through several times, many just once.

        Each batch is told apart from ``NOISE`` words drawn from the unigram
        distribution, which all its examples share, so the scores are matrix products.
        The examples of a context stay together: the noise is scored once for all of them.
        """
        rng, n = np.random.default_rng(seed), len(shares)
        expected = np.log(NOISE * shares).astype(np.float32)
        parts = (self.last, self.second, self.target, self.bias)
        step = [np.full_like(part, 1e-4) for part in parts]
        starts = np.flatnonzero(np.diff(contexts, prepend=-1))
        sizes = np.diff(starts, append=len(contexts))
        contexts = contexts[starts]
        # The largest array of a batch is used again and changed in place.
        room = np.empty((min(BATCH, len(starts)), NOISE), np.float32)
        for some in batches(sizes, -(-LEAST_STEPS * BATCH // len(targets)), rng):
            size = sizes[some]
            first = np.cumsum(size) - size
            rows = np.repeat(starts[some] - first, size) + np.arange(size.sum())
            second, last = np.divmod(contexts[some], n)
            target, share = targets[rows], weights[rows]
            share = (share / share.sum()).astype(np.float32)
            noise, offset = rng.choice(n, NOISE, p=shares), self.bias - expected
            against, towards = self.target[noise], self.target.take(target, 0)
            aim = self.last.take(last, 0)
            aim += self.second.take(second, 0)
            each = np.repeat(aim, size, axis=0)
            real = np.einsum("ij,ij->i", each, towards) + offset[target]
            real = -share / (1 + np.exp(np.clip(real, -30, 30)))
            false = np.matmul(aim, -against.T, out=room[:len(some)])
            false -= offset[noise]
            np.exp(np.minimum(false, 30, out=false), out=false)
            false += 1
            np.divide(np.add.reduceat(share, first)[:, None], false, out=false)
            slopes = [np.zeros_like(part) for part in parts]
            towards *= real[:, None]
            back = np.add.reduceat(towards, first)
            back += false @ against
            add_rows(slopes[0], last, back)
            add_rows(slopes[1], second, back)
            each *= real[:, None]
            add_rows(slopes[2], target, each)
            np.add.at(slopes[2], noise, false.T @ aim)
            slopes[3] += np.bincount(target, real, n)
            np.add.at(slopes[3], noise, false.sum(axis=0))
            for part, slope, sum_of_squares in zip(parts, slopes, step, strict=True):
                sum_of_squares += slope ** 2
                part -= rate * slope / np.sqrt(sum_of_squares)

    def normaliser(self, contexts: np.ndarray) -> np.ndarray:
        """Log of the softmax denominator of each context, in ascending order."""
        return log_sums(self.last, self.second, self.target, self.bias, contexts)

    @cached_property
    def all_normalisers(self) -> np.ndarray:
        """The same for every context; a worker computes them once for all its texts."""
        n = len(self.bias)
        out = np.empty(n * n, np.float32)
        # In parts, because the codes of all contexts take several times the room of the result.
        for start in range(0, n * n, 256 * n):
            out[start:start + 256 * n] = self.normaliser(np.arange(start, min(start + 256 * n, n * n)))
        return out

    def log10(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """log10 probability of each class in its context."""
        n, out = len(self.bias), np.empty(len(targets))
        if n <= KEPT_CLASSES:
            below, place = self.all_normalisers, contexts
        else:
            used, place = np.unique(contexts, return_inverse=True)
            below = self.normaliser(used)
        for at in range(0, len(targets), 1 << 16):
            c, t = contexts[at:at + (1 << 16)], targets[at:at + (1 << 16)]
            aim = self.last[c % n] + self.second[c // n]
            out[at:at + (1 << 16)] = np.einsum("ij,ij->i", aim, self.target[t]) + self.bias[t] - below[place[at:at + (1 << 16)]]
        return out / np.log(10)


def log_sums(last: np.ndarray, second: np.ndarray, target: np.ndarray, bias: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Log of the softmax denominator of each context (ascending codes ``last + n * second``).

    A context's vector is a sum of two, so the exponential of a score is a product:
    the exponentials are taken once per class and not once per context, and the
    denominators are matrix products. Contexts are handled in groups of equal
    second last classes, so memory grows with the number of classes only.
    """
    n, out = len(last), np.empty(len(contexts), np.float32)
    lasts, columns = np.unique(contexts % n, return_inverse=True)
    of_last = last[lasts] @ target.T
    of_last += bias
    top = of_last.max(axis=1)
    of_last -= top[:, None]
    np.exp(of_last, out=of_last)
    starts = np.searchsorted(contexts // n, np.arange(0, n + 64, 64))
    for block, (a, b) in enumerate(zip(starts, starts[1:], strict=False)):
        if a == b:
            continue
        scores = second[64 * block:64 * block + 64] @ target.T
        highest = scores.max(axis=1)
        row, column = contexts[a:b] // n - 64 * block, columns[a:b]
        if b - a > len(lasts):
            sums = (np.exp(scores - highest[:, None]) @ of_last.T)[row, column]
        else:
            of_second, sums = np.exp(scores - highest[:, None]), np.empty(b - a, np.float32)
            for at in range(0, b - a, 4096):
                sums[at:at + 4096] = np.einsum("ij,ij->i", of_second[row[at:at + 4096]], of_last[column[at:at + 4096]])
        out[a:b] = np.log(np.maximum(sums, SMALL)) + top[column] + highest[row]
        # Where the two vectors point to different classes, the products are too small to be exact.
        weak = np.flatnonzero(sums <= SMALL)
        for some in np.array_split(weak, -(-len(weak) // 1024)) if len(weak) else ():
            scores = (last[lasts[column[some]]] + second[64 * block + row[some]]) @ target.T + bias
            most = scores.max(axis=1)
            out[a + some] = most + np.log(np.exp(scores - most[:, None]).sum(axis=1))
    return out


def discriminant(aims: np.ndarray, label: np.ndarray, prior: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vector and bias of each label, from the context vectors in which it occurs and its log probability in any context.

    These are those of a linear discriminant: how far a label's contexts lie from all
    contexts. Labels seen less often are drawn closer to the centre, by as much as the
    contexts of different labels differ beyond chance; one never seen stays there.
    """
    n, width = np.bincount(label, minlength=len(prior)), aims.shape[1]
    labels = np.count_nonzero(n)
    if labels < 2:
        return np.zeros((len(prior), width), np.float32), prior.astype(np.float32)
    at = aims - (centre := aims.mean(axis=0, dtype=np.float64))
    means = np.stack([np.bincount(label, column, len(prior)) for column in at.T], axis=1) / np.maximum(n, 1)[:, None]
    total = at.T @ at / len(at) + 1e-6 * np.eye(width)
    between = (n * np.einsum("ij,ij->i", means @ np.linalg.inv(total), means)).sum() / width
    trust = n * max(0.0, (between - labels + 1) / len(at))
    inner = total - (means.T * n) @ means / len(at)
    means *= (trust / (1 + trust))[:, None]
    vectors = means @ np.linalg.inv(0.95 * inner + 0.05 * total)
    return vectors.astype(np.float32), (prior - vectors @ centre - (vectors * means).sum(axis=1) / 2).astype(np.float32)


def log_softmax(aims: np.ndarray, vectors: np.ndarray, bias: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log probability of the chosen label in each row's context."""
    out = np.empty(len(aims))
    for at in range(0, len(aims), 1 << 14):
        scores = aims[at:at + (1 << 14)] @ vectors.T
        scores += bias
        scores -= scores.max(axis=1, keepdims=True)
        own = scores[np.arange(len(scores)), chosen[at:at + (1 << 14)]]
        out[at:at + (1 << 14)] = own - np.log(np.exp(scores, out=scores).sum(axis=1))
    return out


def word_scores(model: LogBilinear, contexts: np.ndarray, word: np.ndarray, learnt: np.ndarray, counts: Counts) -> np.ndarray:
    """log10 probability of each occurrence of a word, given its class and context.

    The words, from the most frequent to those never seen, are cut into groups, about as
    many as each has words. One softmax gives the group and another the word within it,
    so an occurrence is not compared with every word of its class.
    """
    n_classes = len(model.bias)
    aims = model.last.take(contexts % n_classes, 0)
    aims += model.second.take(contexts // n_classes, 0)
    times = np.bincount(word[learnt], minlength=word.max() + 1)
    order = np.argsort(-times, kind="stable")
    seen = np.count_nonzero(times)
    place = np.empty(len(times), np.int64)
    # The last place stands for all words never seen.
    place[order] = np.minimum(np.arange(len(times)), seen)
    word = place[word]
    prior = counts.within_rare(np.append(times[order[:seen]], 0)) * np.log(10)
    prior[-1] -= np.log(counts.rare_classes)

    size = round(len(prior) ** 0.5)
    starts = np.arange(0, len(prior), size)
    known = aims[learnt]
    out = log_softmax(aims, *discriminant(known, word[learnt] // size, np.logaddexp.reduceat(prior, starts)), word // size)
    vectors, bias = discriminant(known, word[learnt], prior)
    rows = np.argsort(word // size, kind="stable")
    for start, some in zip(starts, np.split(rows, np.searchsorted(word[rows] // size, np.arange(1, len(starts)))), strict=True):
        if len(some):
            out[some] += log_softmax(aims[some], vectors[start:start + size], bias[start:start + size], word[some] - start)
    return out / np.log(10)


def chunks(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[list[bytes]]]]:
    """Row numbers with the lower-case words and end mark of their texts, in groups of bounded size."""
    rows, words, size = [], [], 0
    for row, text in enumerate(text_bytes(batch["text"])):
        rows.append(row)
        words.append([*text.lower().split(), END])
        size += len(words[-1])
        if size >= CHUNK_TOKENS // 8:
            yield rows, words
            rows, words, size = [], [], 0
    if rows:
        yield rows, words


def _numbers(words: list[list[bytes]], counts: Counts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all tokens in a row: number of the word with a class of its own (-1: none), class, and context code."""
    lengths = [len(w) for w in words]
    # Texts repeat their words, so each different word is looked up once.
    coded = pa.array(chain.from_iterable(words), pa.large_binary()).dictionary_encode()
    different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    flat = np.fromiter(map(counts.words.get, different, repeat(-1)), np.int64, len(different))
    flat[flat >= counts.classes - 1] = -1
    classes, rare = flat + 1, np.flatnonzero(flat < 0)
    classes[rare] = counts.rare_class(map(different.__getitem__, rare.tolist()), len(rare))
    place = coded.indices.to_numpy()
    flat, classes = flat[place], classes[place]
    starts = np.cumsum([0, *lengths[:-1]])
    # Before a text there are two end marks.
    end = counts.words.get(END, counts.classes)
    end = end + 1 if end < counts.classes - 1 else int(counts.rare_class([END], 1)[0])
    last, second = np.roll(classes, 1), np.roll(classes, 2)
    last[starts] = end
    second[starts] = end
    following = starts + 1
    second[following[following < len(flat)]] = end
    return flat, classes, last + counts.all_classes * second


def count_words(training: DataFrame) -> DataFrame:
    """Occurrences (word, n) of every word and of the end mark."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = [], 0

        def summed() -> list[pa.RecordBatch]:
            total = pa.concat_tables(found).group_by("word", use_threads=False).aggregate([("n", "sum")])
            found.clear()
            return total.select(["word", "n_sum"]).rename_columns(["word", "n"]).to_batches()

        for batch in batches:
            for _, words in chunks(batch):
                part = pa.array(chain.from_iterable(words), pa.binary()).value_counts()
                found.append(pa.table([part.field("values"), part.field("counts")], ["word", "n"]))
                rows += len(part)
                if rows > 1_000_000:
                    yield from summed()
                    rows = 0
        if found:
            yield from summed()

    return training.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def summarise(counts: DataFrame, frequent: int = FREQUENT, classes: int = CLASSES) -> Counts:
    """Totals over all counts, and the at most about ``frequent`` most frequent words."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("distinct"),
                       F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).first()
    above = 0
    if total["distinct"] > frequent:
        above = counts.agg(F.percentile_approx("n", 1 - frequent / total["distinct"], 100_000)).first()[0]
    head = counts.where(F.col("n") > above).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    words = {word: i for i, word in enumerate(head["word"].to_pylist())}
    discount = total["once"] / (total["once"] + 2 * total["twice"]) if total["once"] else 0.5
    found = Counts(total["tokens"], total["distinct"], min(0.95, discount), words, head["n"].to_numpy(),
                   min(classes, len(words) + 1))
    rare = np.zeros(max(1, round(found.rare_words ** 0.5)), np.int64)
    sums = counts.groupBy((F.crc32("word") % len(rare)).alias("number")).agg(F.sum("n").alias("n")).toArrow()
    rare[sums["number"].to_numpy()] = sums["n"].to_numpy()
    for word, n in zip(head["word"].to_pylist()[:found.classes - 1], found.counts.tolist(), strict=False):
        rare[crc32(word) % len(rare)] -= n
    return replace(found, rare=rare)


def train_model(training: DataFrame, counts: Counts) -> LogBilinear:
    """Train on all texts, each task on its own part, and average the results by number of tokens."""
    spark = training.sparkSession
    shared, start = spark.sparkContext.broadcast(counts), LogBilinear.start(counts.class_shares())

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, model = shared.value, start.like(start.flat())
        codes, times, seen, seed = [], [], 0, TaskContext.get().partitionId()

        def examples() -> None:
            # Sorted in place, and counts are added part by part: an index of all codes would take several times their room.
            unique = np.concatenate(codes)
            unique.sort()
            unique = unique[np.append(True, unique[1:] != unique[:-1])]
            weight = np.zeros(len(unique), np.int32)
            while codes:
                weight[np.searchsorted(unique, codes.pop())] += times.pop()
            targets = (unique % counts.all_classes).astype(np.int32)
            unique //= counts.all_classes
            model.train(unique, targets, weight, counts.class_shares(), seed)

        waiting = 0
        for batch in batches:
            for _, words in chunks(batch):
                _, classes, contexts = _numbers(words, counts)
                found, n = np.unique(contexts * counts.all_classes + classes, return_counts=True)
                codes.append(found)
                times.append(n.astype(np.int32))
                seen, waiting = seen + len(classes), waiting + len(classes)
                if waiting >= CHUNK_TOKENS:
                    examples()
                    waiting = 0
        if codes:
            examples()
        if seen:
            yield pa.RecordBatch.from_pylist([{"weights": (model.flat() * np.float64(seen)).tobytes(), "n": seen}])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                total, n = total + np.frombuffer(row["weights"]), n + row["n"]
        if n:
            yield pa.RecordBatch.from_pylist([{"weights": total.tobytes(), "n": n}])

    schema = "weights binary, n long"
    parts = training.select("text").mapInArrow(learn, schema)
    # Sums in two steps, so that the last one adds few rows whatever the number of tasks.
    with small_batches(spark):
        sums = parts.repartition(16).mapInArrow(add, schema).toArrow().to_pylist()
    if not sums:
        return start
    return start.like(sum(np.frombuffer(row["weights"]) for row in sums) / sum(row["n"] for row in sums))


def score_documents(docs: DataFrame, frequent: int = FREQUENT, classes: int = CLASSES) -> DataFrame:
    """Score whole texts: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are the words in lower case (A-Z) and one end mark. Documents of the
    held-out fold are scored but not learnt from. base_score is the log10
    probability under add-one unigrams, score that of the language model. NULL
    texts count as empty; each repeated row is learnt from and returned; rows
    without doc_id are learnt from. Other columns are not read.
    """
    held_out = F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False))
    docs = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), F.col("text").cast("string"))
    training = docs.where(~F.col("held_out"))
    table = saved(count_words(training), "word-counts")
    counts = summarise(table, frequent, classes)
    model = train_model(training, counts)
    shared = docs.sparkSession.sparkContext.broadcast((counts, model))

    sums = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    names = [field.split()[0] for field in sums.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    packed = ["class", "rows", "contexts", "words"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per document with its sums over classes and frequent words, and one per class of rarer words.

        The latter holds all occurrences in a few documents; ``row`` is the first of them.
        """
        counts, model = shared.value
        task = TaskContext.get().partitionId()
        first = task << 33
        base = np.append(counts.base(counts.counts[:counts.classes - 1]), 0.0)
        for batch in batches:
            for rows, words in chunks(batch):
                flat, classes, contexts = _numbers(words, counts)
                lengths = np.array([len(w) for w in words])
                starts = np.cumsum(lengths) - lengths
                held = batch["held_out"].take(pa.array(rows))
                own = [pa.array(first + np.arange(len(rows))), batch["doc_id"].take(pa.array(rows)), held, pa.array(lengths),
                       pa.array(np.add.reduceat((flat >= 0).astype(np.int64), starts)),
                       pa.array(np.add.reduceat(base[flat], starts)),
                       pa.array(np.add.reduceat(model.log10(contexts, classes), starts)),
                       # Below 0 there are no classes, so each task's documents stay together.
                       pa.array(np.full(len(rows), -1 - task)), *[pa.nulls(len(rows), pa.binary())] * 3]
                yield pa.RecordBatch.from_arrays(own, names + packed)

                rare = np.flatnonzero(flat < 0)
                rare = rare[np.argsort(classes[rare], kind="stable")]
                found, begin = np.unique(classes[rare], return_index=True)
                # The lowest bit says whether the document is held out.
                text = np.repeat(2 * np.arange(len(rows)) + held.to_numpy(zero_copy_only=False), lengths)[rare].astype(np.int32)
                every = list(chain.from_iterable(words))
                parts = [(a, b) for a, b in zip(begin.tolist(), [*begin[1:].tolist(), len(rare)], strict=False) if b > a]
                columns = [[text[a:b].tobytes() for a, b in parts], [contexts[rare[a:b]].astype(np.int32).tobytes() for a, b in parts],
                           [b" ".join([every[i] for i in rare[a:b].tolist()]) for a, b in parts]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(parts), first)), *(pa.nulls(len(parts), kind) for kind in kinds[1:]), pa.array(found),
                     *(pa.array(column, pa.binary()) for column in columns)], names + packed)
                first += len(rows)

    def score_class(held: pa.Table) -> pa.Table:
        """Sums over the words of one class for each document that holds some."""
        if held["class"][0].as_py() < 0:
            return held.select(names)
        counts, model = shared.value
        text, context = (np.concatenate([np.frombuffer(b, np.int32) for b in held[name].to_pylist()]) for name in packed[1:3])
        row = np.repeat(held["row"].to_numpy(), [len(b) // 4 for b in held["rows"].to_pylist()]) + text // 2
        numbers = pc.split_pattern(pc.cast(held["words"].combine_chunks(), pa.large_string()), " ").flatten().dictionary_encode()
        # Numbered in alphabetical order, so that words seen equally often are grouped alike in every run.
        ordered = pc.sort_indices(numbers.dictionary).to_numpy()
        number = np.empty(len(ordered), np.int64)
        number[ordered] = np.arange(len(ordered))
        word, learnt = number[numbers.indices.to_numpy()], text % 2 == 0
        n = np.bincount(word[learnt], minlength=len(numbers.dictionary))[word]
        rows, place = np.unique(row, return_inverse=True)
        each = [np.bincount(place, value) for value in (n > 0, counts.base(n), word_scores(model, context, word, learnt, counts))]
        return pa.table([pa.array(rows), *(pa.nulls(len(rows), kind) for kind in kinds[1:4]), pa.array(each[0].astype(np.int64)),
                         pa.array(each[1]), pa.array(each[2])], names)

    pieces = docs.mapInArrow(score, f"{sums}, class long, rows binary, contexts binary, words binary")
    scored = (pieces.groupBy("class").applyInArrow(score_class, sums).groupBy("row")
              .agg(F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
                   F.sum("n_known").alias("n_known"), F.lit(counts.tokens).cast("long").alias("train_tokens"),
                   F.sum("base_score").alias("base_score"), F.sum("score").alias("score"))
              .drop("row"))
    # Saved, so that whole texts reach Python in small batches whatever the caller does with the scores.
    return saved(scored, "text-scores")
