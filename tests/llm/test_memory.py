"""Whole texts pass through Python a few at a time."""

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm.language_model import score_documents
from salesmart.llm.text import saved, text_bytes
from salesmart.llm.word_encoder import encoder, tokenizer_path


def peak_bytes(run) -> int:
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_texts_are_copied_a_few_at_a_time():
    column = pa.array(["x" * 5000] * 4000 + [None])
    assert peak_bytes(lambda: sum(map(len, text_bytes(column)))) < 5_000_000
    assert list(text_bytes(column)) == [b"x" * 5000] * 4000 + [b""]


def test_python_gets_texts_in_small_batches(spark):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": pa.array([batch.nbytes], pa.int64())})

    docs = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    found = [row.size for row in saved(docs.mapInArrow(sizes, "size long"), "batch-sizes").collect()]
    assert sum(found) > 30_000_000 and max(found) < 10_000_000
    assert spark.conf.get(setting) == before


def runs_python(df) -> bool:
    """Whether a frame still has to hand rows to Python, in batches as large as its reader's settings allow."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return "InArrow" in plan or "ArrowEvalPython" in plan


def test_scores_of_whole_texts_are_saved(spark):
    docs = spark.createDataFrame([(i, f"some words of text {i}") for i in range(20)], "doc_id long, text string")
    assert not runs_python(score_documents(docs))


def test_filters_of_whole_texts_save_what_they_keep(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"some words of text {i}") for i in range(20)], "doc_id long, text string")
    # Labels made up for the test.
    docs.selectExpr("doc_id", "1 quality", "0 toxic").write.parquet(str(tmp_path / "labels.parquet"))
    stages = dict(corpus_pipeline.STAGES)
    for name in ("toxicity", "secrets"):
        assert not runs_python(stages[name](spark, docs, str(tmp_path)))


def test_encoder_forgets_words():
    words = encoder(tokenizer_path())
    before = [ids.tolist() for ids in words.encode([b"good words", b"words"])]
    assert words.young
    words.forget()
    assert not words.young and not words.old
    assert [ids.tolist() for ids in words.encode([b"good words", b"words"])] == before
