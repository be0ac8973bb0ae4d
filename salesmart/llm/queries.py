"""The text operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (chosen_path, filter_audit, language_model, mixing, packing, quality, rp_forest, secret_scan,
                           simhash, token_store, toxicity, winnowing)
from salesmart.llm.text import read_table, word_count
from salesmart.session import work_dir


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind and all spans."""
    found = (read_table(spark, data_dir, "documents")
             .select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found")))
    count = {f"n_{kind}": secret_scan.count_kind(F.col("found"), kind) for kind in secret_scan.BASE_KINDS}
    base = secret_scan.format_spans(F.filter("found", lambda s: s["kind"].isin(*secret_scan.BASE_KINDS)))
    return (found.withColumns(count | {"base_sha256": F.sha2(base, 256), "spans": secret_scan.format_spans(F.col("found"))})
            .drop("found"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 4096 tokens."""
    return packing.packed_sequences(read_table(spark, data_dir, "documents"), with_ids=False)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and report each one as read back from it."""
    path = work_dir(spark, "token-store")
    token_store.write_token_store(read_table(spark, data_dir, "documents"), path)
    return token_store.stored_documents(token_store.read_token_store(spark, path))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows for every embedding whose vec_id is divisible by 20."""
    return rp_forest.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(read_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times the corpus takes."""
    sizes = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return (mixing.mix_sources(mixing.saved(sizes, "document-sizes"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winnowing fingerprints of every document and its edited text, with their likeness."""
    return winnowing.compare_with_next(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each labelled kind of harm for every document, and whether it counts as toxic."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity.harm_labels(read_table(spark, data_dir, "labels")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from trusted good ones and unlabelled text."""
    return quality.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under the corpus's own language model."""
    return language_model.score_documents(read_table(spark, data_dir, "documents"))


def audited_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, for every order of the filters."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def shingle_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document by its word shingles."""
    return chosen_path.shingle_groups(read_table(spark, data_dir, "documents"))
