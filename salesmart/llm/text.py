"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import ensure_checkpoint_dir, table_path, work_dir

# A word is a run of characters outside blank, tab, line feed, vertical tab, form feed and return;
# bytes.split() uses the same set.
WORD = r"[^\x20\x09-\x0D]+"
BROADCAST_ROWS = 100_000
_BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of the data folder, with the shared checkpoint folder made ready."""
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(table_path(data_dir, name))


@contextmanager
def small_batches(spark: SparkSession, size: str = "8m") -> Iterator[None]:
    """Run jobs that hand whole texts to Python in batches of at most ``size``, then restore the setting.

    A batch is held several times over, by the executor and by its Python workers.
    """
    before = spark.conf.get(_BATCH_SIZE)
    spark.conf.set(_BATCH_SIZE, size)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SIZE, before)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to a new folder on shared storage and read it back.

    Later steps then use one fixed result, whatever executors are lost, and
    Spark knows its size when it plans them.
    """
    path = work_dir(df.sparkSession, purpose)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: pa.Array, at_once: int = 256) -> Iterator[bytes]:
    """UTF-8 bytes of each text; NULL becomes empty. Only ``at_once`` texts are copied at a time."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    for start in range(0, len(column), at_once):
        for value in pc.cast(column.slice(start, at_once), kind).to_pylist():
            yield value or b""


def texts(column: pa.Array) -> list[str]:
    """Each text; NULL becomes empty."""
    return [value or "" for value in column.to_pylist()]


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fold(doc_id: Column, modulus: int) -> Column:
    """Stable fold of a document: CRC-32 of its id written as text, modulo ``modulus``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def broadcast_if_small(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a materialised frame for broadcasting if it has at most ``most`` rows.

    Beyond that the join shuffles, and adaptive execution splits its hot keys.
    """
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df
