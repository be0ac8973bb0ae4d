"""SimHash near-duplicates through covering locality-sensitive hashing.

A fingerprint has 64 bits. Every bit gets one of ``2**(r+1) - 1`` colours, a
non-zero vector of r+1 bits. Table v keeps the bits whose colour has an odd
number of ones in common with v. Any r bits have colours that span at most r
dimensions, so some v is orthogonal to all of them and its table ignores just
these bits: two fingerprints within distance r always share a bucket, not only
with high probability.

A bucket's fingerprints are compared in one task, which returns a spanning
forest of the close pairs instead of all pairs. Buckets with too many different
fingerprints are dealt out again by the same masks over the bits they still
leave open; two such steps leave so few open bits that a bucket is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.text import saved, text_bytes
from salesmart.operators.graph import connected_components

BITS = 64
HASH_SEED = 42
BUCKET = 4096
_LANES = np.uint64(0x0101010101010101)


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Fingerprint of a UTF-8 text: each bit is the majority of that bit over the shingles' hashes.

    Letters A-Z count as lower case. A text with fewer words than a shingle is
    one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    rows = zip(*(words[i:] for i in range(shingle_words)), strict=False) if len(words) >= shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in map(b" ".join, rows)], np.uint64)
    counts = np.empty((8, 8), np.int64)
    # Bit j of all eight bytes at once; a byte lane holds the count of up to 255 hashes.
    starts = np.arange(0, len(hashes), 255)
    for j in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(j)) & _LANES, starts)
        counts[:, j] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of a text as a (signed) long."""
    @F.arrow_udf("long")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            prints = np.array([simhash(t, shingle_words) for t in text_bytes(batch)], np.uint64)
            yield pa.array(prints.view(np.int64))

    return compute.asNondeterministic()(text)


def covering_masks(radius: int, bits: list[int] | None = None) -> list[int]:
    """Masks over the given bit positions; any ``radius`` of the positions are all left out by some mask."""
    bits = list(range(BITS)) if bits is None else bits
    colours = (1 << radius + 1) - 1
    return [sum(1 << bit for i, bit in enumerate(bits) if ((1 + i % colours) & v).bit_count() % 2)
            for v in range(1, colours + 1)]


def _finer_masks(radius: int) -> list[int]:
    """Each mask together with each covering mask over the bits that it leaves open."""
    return [mask | finer for mask in covering_masks(radius)
            for finer in covering_masks(radius, [b for b in range(BITS) if not mask >> b & 1])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> BITS - 1 else mask


def close_forest(prints: np.ndarray, radius: int) -> list[dict[str, int]]:
    """Pairs at distance up to ``radius`` that connect all fingerprints which such pairs connect."""
    rest, links = prints.astype(np.int64), []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count((rest ^ one).view(np.uint64)) <= radius
            if near.any():
                links += [{"a": int(one), "b": int(other)} for other in rest[near]]
                reached += list(rest[near])
                rest = rest[~near]
    return links


def _buckets(prints: DataFrame, masks: list[int]) -> DataFrame:
    """Fingerprints with their table, their bucket and the bucket's number of fingerprints."""
    tables = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(_signed(m)).alias("mask")) for i, m in enumerate(masks)))
    size = F.count(F.lit(1)).over(Window.partitionBy("table", "bucket"))
    return (prints.withColumn("_t", F.explode(tables))
            .select("fingerprint", F.col("_t.i").alias("table"), F.col("fingerprint").bitwiseAND(F.col("_t.mask")).alias("bucket"))
            .withColumn("n", size).where("n > 1"))


def close_links(prints: DataFrame, radius: int, bucket: int = BUCKET) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all within ``radius`` bits of each other."""
    @F.arrow_udf("array<struct<a:long,b:long>>")
    def link(lists: pa.Array) -> pa.Array:
        found = [close_forest(np.array(values, np.int64), radius) for values in lists.to_pylist()]
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    def linked(buckets: DataFrame) -> DataFrame:
        return (buckets.groupBy("table", "bucket").agg(F.collect_list("fingerprint").alias("members"))
                .select(F.inline(link("members"))))

    coarse = saved(_buckets(prints, covering_masks(radius)), "simhash-buckets")
    crowded = coarse.where(F.col("n") > bucket).select("fingerprint").distinct()
    return linked(coarse.where(F.col("n") <= bucket)).unionAll(linked(_buckets(crowded, _finer_masks(radius)))).distinct()


def simhash_groups(docs: DataFrame, radius: int = 2, shingle_words: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every document.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; component_id is the smallest doc_id that links reach. NULL and empty
    texts have fingerprint 0 and are linked like any other. Each repeated row is
    returned; a row without doc_id takes part but never names a group. Other
    columns are not read.
    """
    prints = saved(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    parts = connected_components(close_links(distinct.select("fingerprint"), radius), "a", "b")
    smallest = (parts.join(distinct, parts["node"] == distinct["fingerprint"])
                .groupBy("component").agg(F.min("first").alias("component_id")))
    named = parts.join(smallest, "component").select(F.col("node").alias("fingerprint"), "component_id")
    groups = (distinct.join(named, "fingerprint", "left")
              .select("fingerprint", F.coalesce("component_id", "first").alias("component_id")))
    return (prints.join(groups, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def keep_one_per_group(docs: DataFrame, radius: int = 2, shingle_words: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest doc_id stays.

    NULL and empty texts form one group. Repeated rows of one doc_id and text count
    as copies; a doc_id with different texts counts as different documents. Rows
    without doc_id are kept. All columns stay as they are.
    """
    text_hash = F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")
    prints = saved(docs.where(F.col("doc_id").isNotNull())
                   .select(F.struct("doc_id", text_hash).alias("document"), fingerprint(F.col("text"), shingle_words).alias("fingerprint")),
                   "simhash")
    first = saved(prints.groupBy("fingerprint").agg(F.min("document").alias("first")), "simhash-first")
    parts = connected_components(close_links(first.select("fingerprint"), radius), "a", "b").withColumnRenamed("node", "fingerprint")
    chosen = (first.join(parts, "fingerprint", "left").groupBy(F.coalesce("component", "fingerprint"))
              .agg(F.min("first").alias("first")).select("first.*", F.lit(True).alias("chosen")))
    again = Window.partitionBy("doc_id", "text_hash").orderBy("text_hash")
    return (docs.select(F.struct("*").alias("document"), "doc_id", text_hash).join(chosen, ["doc_id", "text_hash"], "left")
            .withColumn("row", F.row_number().over(again))
            .where(F.col("doc_id").isNull() | (F.col("chosen") & (F.col("row") == 1))).select("document.*"))
