"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed; of each ``window`` neighbouring
hashes the smallest is kept, the rightmost one if several are equal. Two texts
that share a passage of at least ``gram + window - 1`` characters therefore
share a kept hash, and its positions say where.

Short texts have a smaller window, so that half of a text suffices as the
shared passage once it is a gram long. A smaller window keeps all hashes that a
larger one keeps, so texts of any length stay comparable.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import texts

GRAM, WINDOW = 12, 16
# Texts are hashed in stretches of this many characters, which bounds memory.
STRETCH = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_LOW = np.uint64(0xFFFFFFFF)


@functools.cache
def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """32-bit hash of each run of ``gram`` code points, rolled as differences of one running sum."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_BASE, STRETCH * 2)[:len(codes)], out=sums[1:])
    rolled = (sums[gram:] - sums[:-gram]) * _powers(pow(_BASE, -1, 1 << 64), STRETCH * 2)[:len(codes) - gram + 1]
    mixed = (rolled ^ (rolled >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return mixed >> np.uint64(32)


def _window_minima(values: np.ndarray, window: int) -> np.ndarray:
    """Smallest of each ``window`` neighbours, by doubling."""
    width = 1
    while width < window:
        step = min(width, window - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


@dataclass(frozen=True)
class Fingerprint:
    """Kept hashes with their positions in the text, ascending."""

    hashes: np.ndarray
    positions: np.ndarray

    def text(self) -> str:
        """Hexadecimal: 8 digits of hash and 8 of position for each kept hash."""
        return np.stack([self.hashes, self.positions], axis=1).astype(">u4").tobytes().hex()

    def likeness(self, other: Fingerprint) -> float:
        """Shared part of all different hashes, 0 to 1; two empty fingerprints are alike."""
        mine, theirs = np.unique(self.hashes), np.unique(other.hashes)
        shared = len(np.intersect1d(mine, theirs, assume_unique=True))
        everything = len(mine) + len(theirs) - shared
        return shared / everything if everything else 1.0


def winnow(text: str, gram: int = GRAM, window: int | None = None) -> Fingerprint:
    """Fingerprint of a text by code points.

    Without ``window`` it is ``WINDOW``, or less if half of the text is shorter
    than ``gram + WINDOW - 1`` characters.

    A text shorter than a gram is one gram; one with fewer grams than a window
    is one window. An empty text has an empty fingerprint.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not len(codes):
        return Fingerprint(np.empty(0, np.uint32), np.empty(0, np.uint32))
    if window is None:
        window = min(WINDOW, max(1, (len(codes) + 1) // 2 - gram + 1))
    gram = min(gram, len(codes))
    grams = len(codes) - gram + 1
    window = min(window, grams)
    kept = []
    for start in range(0, grams - window + 1, STRETCH):
        part = codes[start:start + STRETCH + window + gram - 2]
        hashes = gram_hashes(part, gram)
        # The complement of the position in the low bits makes the rightmost of equal hashes the smallest.
        places = np.arange(start, start + len(hashes), dtype=np.uint64)
        kept.append(np.unique(_window_minima(hashes << np.uint64(32) | (_LOW - places), window)))
    chosen = np.unique(np.concatenate(kept))
    positions = _LOW - (chosen & _LOW)
    order = np.argsort(positions)
    return Fingerprint((chosen >> np.uint64(32))[order].astype(np.uint32), positions[order].astype(np.uint32))


def winnowed(text: Column, gram: int = GRAM, window: int | None = None) -> Column:
    """Fingerprint of a text column as array<struct<hash, position>>; NULL counts as empty."""
    kind = pa.list_(pa.struct([("hash", pa.int64()), ("position", pa.int64())]))

    @F.arrow_udf("array<struct<hash:long,position:long>>")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            prints = [winnow(text, gram, window) for text in texts(batch)]
            yield pa.array([[{"hash": int(h), "position": int(p)} for h, p in zip(f.hashes, f.positions, strict=True)]
                            for f in prints], kind)

    return compute.asNondeterministic()(text)


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the start of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _id_edges(docs: DataFrame, parts: int) -> list[int]:
    """Upper ends of up to ``parts`` ranges of doc_id with about as many rows each; every end is an id that occurs."""
    shares = [i / parts for i in range(1, parts)]
    found = docs.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, shares or [0.5])), 10 * parts).alias("inner"),
                     F.max("doc_id").alias("last")).first()
    inner = (found["inner"] or []) if parts > 1 else []
    return sorted({*inner, found["last"]} - {None})


def compare_with_next(docs: DataFrame, gram: int = GRAM, window: int | None = None) -> DataFrame:
    """Fingerprint each document, its edited text and the likeness to the next document.

    Documents follow each other by descending doc_id, after the last comes the
    first. The edited text has its last half replaced by the start of the next
    one. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next. NULL texts count as empty,
    rows without doc_id come last, rows that repeat a doc_id follow each other
    by text. Other columns are not read.

    Rows are dealt to ranges of doc_id and sorted there. The first document of
    each range is also sent, as a guest, to the range before it, whose last
    document needs it; so each text is shuffled once.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = np.array(_id_edges(docs, parts) or [0], np.int64)

    @F.arrow_udf("array<struct<part:int,guest:boolean>>")
    def places(ids: pa.Array) -> pa.Array:
        out = []
        for value in ids.to_pylist():
            # Ranges are numbered by descending ids.
            part = len(edges) - 1 - (int(np.searchsorted(edges, value)) if value is not None else 0)
            head = value is not None and bool(value == edges[len(edges) - 1 - part])
            out.append([{"part": part, "guest": False}]
                       + [{"part": (part - 1) % len(edges), "guest": True}] * head)
        return pa.array(out, pa.list_(pa.struct([("part", pa.int32()), ("guest", pa.bool_())])))

    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def beside(held: tuple, text: str, own: Fingerprint) -> tuple:
        doc_id, held_text, held_print = held
        changed = edited(held_text, text)
        after = winnow(changed, gram, window)
        return (doc_id, len(held_text), hashlib.sha256(changed.encode()).hexdigest(), held_print.text(), after.text(),
                held_print.likeness(after), held_print.likeness(own))

    def result(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          [field.split()[0] for field in schema.split(", ")])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = held = None
        for batch in batches:
            rows = []
            for doc_id, text, guest in zip(batch["doc_id"].to_pylist(), texts(batch["text"]),
                                           batch["guest"].to_pylist(), strict=True):
                if guest and held is None:
                    continue
                own = winnow(text, gram, window)
                first = first or (text, own)
                if held:
                    rows.append(beside(held, text, own))
                held = None if guest else (doc_id, text, own)
            yield result(rows)
        if held:  # no row has a doc_id, so there was no guest
            yield result([beside(held, *first)])

    return (docs.withColumn("_place", F.explode(places("doc_id")))
            .select("doc_id", "text", F.col("_place.part").alias("part"), F.col("_place.guest").alias("guest"))
            .repartitionById(len(edges), F.col("part"))
            .sortWithinPartitions("guest", F.col("doc_id").desc_nulls_last(), "text")
            .mapInArrow(compare, schema))
