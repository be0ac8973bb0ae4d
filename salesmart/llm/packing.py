"""Pack token sequences of fixed capacity with little padding.

Documents are encoded, cut into pieces only where they exceed the capacity, and
packed by best-two-fit: a bin is filled greedily with the longest pieces that
fit; then its smallest piece is swapped for two waiting pieces that together
fill the enlarged gap more tightly.

Each task packs the pieces of its own input split from a pool of bounded size.
The pool is topped up while bins are made, which keeps short pieces at hand to
close gaps; only the last bins of a split can stay loose. Their pieces, few of
each split, are brought together and packed again, so the result is as tight
however many splits there are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.text import saved, text_bytes
from salesmart.llm.word_encoder import ID, encoder, tokenizer_path

POOL = 8192
# Sequence numbers of a split start at its partition number, shifted by these bits; repacked ones have the top bit set.
SPLIT_SHIFT, REPACKED = 33, 1 << 62
# A bin with more than this part of its capacity open is loose.
LOOSE = 1 / 256
LOOSE_PIECES = 250_000
# Tasks hand over their packed pieces in batches of about so many tokens.
BATCH_TOKENS = 1 << 20


@dataclass
class Pool:
    """Waiting pieces by length; ``lengths`` has bit n set while a piece of length n waits."""

    capacity: int
    pieces: dict[int, list] = field(default_factory=dict)
    size: int = 0
    lengths: int = 0
    mirrored: int = 0

    def add(self, length: int, piece: object) -> None:
        self.pieces.setdefault(length, []).append(piece)
        self.size += 1
        self.lengths |= 1 << length
        self.mirrored |= 1 << (self.capacity - length)

    def take(self, length: int) -> tuple[int, object]:
        waiting = self.pieces[length]
        piece = waiting.pop()
        self.size -= 1
        if not waiting:
            self.lengths ^= 1 << length
            self.mirrored ^= 1 << (self.capacity - length)
        return length, piece

    def longest(self, room: int) -> int:
        """Length of the longest waiting piece that fits, 0 if none does."""
        return (self.lengths & ((2 << room) - 1)).bit_length() - 1 if self.lengths & ((2 << room) - 2) else 0

    def two(self, room: int, more_than: int) -> tuple[int, int] | None:
        """Lengths of two pieces with the largest sum up to ``room``, if above ``more_than``."""
        for total in range(room, more_than, -1):
            # Bit a is left where both a and total - a wait.
            both = self.lengths & (self.mirrored >> (self.capacity - total))
            while both:
                a = both.bit_length() - 1
                if 2 * a != total or len(self.pieces[a]) > 1:
                    return a, total - a
                both ^= 1 << a
        return None


def fill_bin(pool: Pool) -> list[tuple[int, object]]:
    """Take one bin's pieces from a pool that is not empty."""
    room, taken = pool.capacity, []
    while length := pool.longest(room):
        taken.append(pool.take(length))
        room -= length
    if room and taken:
        smallest = min(range(len(taken)), key=lambda i: taken[i][0])
        length, piece = taken[smallest]
        if pair := pool.two(length + room, length):
            taken[smallest:smallest + 1] = [pool.take(n) for n in pair]
            pool.add(length, piece)
    return taken


def pack(pieces: Iterator[tuple[int, object]], capacity: int, most: int = POOL) -> Iterator[list[tuple[int, object]]]:
    """Bins of (length, piece); lengths must lie between 1 and ``capacity``."""
    pool = Pool(capacity)
    for length, piece in pieces:
        if length == capacity:
            yield [(length, piece)]
            continue
        pool.add(length, piece)
        while pool.size >= most:
            yield fill_bin(pool)
    while pool.size:
        yield fill_bin(pool)


def packed_sequences(docs: DataFrame, capacity: int = 4096, end_id: int = 1, tokenizer: str | None = None,
                     with_ids: bool = True) -> DataFrame:
    """One row per piece of a document, with its place in a packed sequence.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset and,
    with ``with_ids``, the token ids. A NULL or empty text is a piece that holds
    only the end id. Repeated rows are packed each time they occur; columns
    besides doc_id and text are not read.
    """
    path = tokenizer_path(tokenizer)
    schema = ("doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
              + ", ids array<int>" * with_ids)
    names = [part.split()[0] for part in schema.split(", ") if not part.startswith("ids ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
        for batch in batches:
            for doc_id, ids in zip(batch[0].to_pylist(), encoder(path).encode(text_bytes(batch[1])), strict=True):
                ids = np.append(ids, ID.type(end_id))
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start:start + capacity]
                    crc = zlib.crc32(part.tobytes())
                    yield len(part), (doc_id, piece, start, crc, part.astype(np.int32) if with_ids else None)
        encoder(path).forget()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << SPLIT_SHIFT
        rows: list[tuple] = []

        def flush() -> pa.RecordBatch:
            types = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.list_(pa.int32())]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=False)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, [*names, *["ids"] * with_ids])

        waiting = 0
        for sequence, members in enumerate(pack(cut(batches), capacity)):
            offset = 0
            loose = sum(length for length, _ in members) < capacity * (1 - LOOSE)
            for length, (doc_id, piece, start, crc, ids) in members:
                at = (None, None) if loose else (first + sequence, offset)
                rows.append((doc_id, piece, start, length, crc, *at, *[ids] * with_ids))
                offset += length
            waiting += offset
            if waiting >= BATCH_TOKENS:
                yield flush()
                waiting = 0
        if rows:
            yield flush()

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, kind = REPACKED + (TaskContext.get().partitionId() << SPLIT_SHIFT), None

        def pieces() -> Iterator[tuple[int, dict]]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema
                for i, row in enumerate(batch.select(names).to_pylist()):
                    # As a list of Python numbers the ids would take ten times the room.
                    yield row["length"], row | ({"ids": batch["ids"][i].values.to_numpy().copy()} if with_ids else {})

        for sequence, members in enumerate(pack(pieces(), capacity)):
            offsets = np.cumsum([0, *(length for length, _ in members)]).tolist()
            yield pa.RecordBatch.from_pylist([row | {"sequence_id": first + sequence, "offset": at}
                                              for (_, row), at in zip(members, offsets, strict=False)], kind)

    placed = saved(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(place, schema), "packed-pieces")
    loose = placed.where(F.col("sequence_id").isNull())
    tasks = 1 + loose.count() // LOOSE_PIECES
    return placed.where(F.col("sequence_id").isNotNull()).unionAll(loose.repartition(tasks).mapInArrow(repack, schema))
