"""Token ids of a corpus as binary files with compact document boundaries.

A store is a folder of Parquet files, which any storage that Spark writes to can
hold and which Spark commits as a whole, also when executors are lost. Each row
is a block of consecutive documents: their ids concatenated as little-endian
integers (2 bytes where the vocabulary allows it, else 4), and the end of each
document coded by Elias-Fano. Blocks run in ascending doc_id order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm import elias_fano
from salesmart.llm.text import broadcast_if_small, text_bytes
from salesmart.llm.word_encoder import ID, encoder, tokenizer_path

BLOCK_TOKENS = 1 << 20
BLOCKS = ("shard int, shard_start long, n_tokens long, id_bytes int, doc_ids array<long>, ends binary, ids binary")


class Block:
    """Documents of one stored block; each is found through the coded boundaries."""

    def __init__(self, ids: bytes, id_bytes: int, ends: bytes):
        self.ids = np.frombuffer(ids, f"<u{id_bytes}")
        self.ends = elias_fano.EliasFano(ends)

    def __len__(self) -> int:
        return len(self.ends)

    def bounds(self, i: int) -> tuple[int, int]:
        return (self.ends[i - 1] if i else 0), self.ends[i]

    def __getitem__(self, i: int) -> np.ndarray:
        start, end = self.bounds(i)
        return self.ids[start:end]


def write_token_store(docs: DataFrame, path: str, end_id: int = 2, tokenizer: str | None = None,
                      block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode whole texts, end each document with ``end_id``, and write a new store at ``path``.

    NULL and empty texts hold only the end id. Rows without doc_id come first;
    rows that repeat a doc_id are all kept, in the order of their texts. Other
    columns are not read.
    """
    source = tokenizer_path(tokenizer)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, written, doc_ids, parts, size = TaskContext.get().partitionId(), 0, [], [], 0
        id_bytes = 2 if encoder(source).tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4

        def flush() -> pa.RecordBatch:
            ends = np.cumsum([len(part) for part in parts])
            row = {"shard": shard, "shard_start": written, "n_tokens": size, "id_bytes": id_bytes, "doc_ids": doc_ids,
                   "ends": elias_fano.encode(ends), "ids": np.concatenate(parts).tobytes()}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("shard", pa.int32()), ("shard_start", pa.int64()), ("n_tokens", pa.int64()), ("id_bytes", pa.int32()),
                ("doc_ids", pa.list_(pa.int64())), ("ends", pa.binary()), ("ids", pa.binary())]))

        for batch in batches:
            for doc_id, ids in zip(batch[0].to_pylist(), encoder(source).encode(text_bytes(batch[1])), strict=True):
                doc_ids.append(doc_id)
                parts.append(np.append(ids, ID.type(end_id)).astype(f"<u{id_bytes}"))
                size += len(parts[-1])
                if size >= block_tokens:
                    yield flush()
                    written, doc_ids, parts, size = written + size, [], [], 0
        encoder(source).forget()
        if parts:
            yield flush()

    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(blocks, BLOCKS)
     .write.option("compression", "zstd").parquet(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Blocks of a store, each with ``start``: the ids in all blocks before it."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard, whatever the number of documents.
    starts = (blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before")))
    return (blocks.join(broadcast_if_small(starts), "shard")
            .withColumn("start", F.col("_before") + F.col("shard_start")).drop("_before"))


def stored_documents(blocks: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and checksum of every stored document, read through the coded boundaries.

    The checksum is the CRC-32 of the ids as little-endian 4-byte integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row["ids"], row["id_bytes"], row["ends"])
                ends = block.ends.decode()
                starts = np.concatenate([[0], ends[:-1]])
                checks = [zlib.crc32(block.ids[a:b].astype(ID).tobytes()) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"], pa.int64()),
                     pa.array(ends - starts, pa.int64()), pa.array(checks, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (blocks.select("start", "id_bytes", "doc_ids", "ends", "ids")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
