"""Turn raw documents into packed training sequences.

Toxic documents go first, then near-duplicates and documents that hold
credentials. The sources left are mixed to their target weights, and the result
is packed into sequences. Each stage is written as Parquet before the next one
reads it, so a stage that fails can start again from there. Filters that read
whole texts in Python save what they keep, since that hands them the texts in
small batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.mixing import mix_sources, repeat_by_copies
from salesmart.llm.packing import packed_sequences
from salesmart.llm.secret_scan import secret_spans
from salesmart.llm.simhash import keep_one_per_group
from salesmart.llm.text import read_table, saved, word_count
from salesmart.llm.toxicity import drop_toxic, harm_labels
from salesmart.session import work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the classifier chain rejects; NULL texts count as empty and repeated rows are judged alike."""
    return saved(drop_toxic(docs, harm_labels(read_table(spark, data_dir, "labels"))), "without-toxic")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in two bits or fewer.

    Repeated rows and all NULL and empty texts are copies; rows without doc_id stay.
    """
    return keep_one_per_group(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a credential; NULL and empty texts hold none."""
    return saved(docs.where(F.size(secret_spans(F.col("text"))) == 0), "without-secrets")


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for.

    NULL and empty texts have no words and stay once if their source has none,
    else as often as its other documents; rows without a source are one source.
    """
    whole = docs.select(F.struct("*").alias("document"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    return repeat_by_copies(mix_sources(whole)).select("document.*")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every piece with its place in a sequence of 4096 tokens; NULL and empty texts are an end mark."""
    return packed_sequences(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near-duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    folder = work_dir(spark, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
