"""Every stage of the corpus pipeline on unusual tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from salesmart.llm.simhash import keep_one_per_group

from .conftest import SCHEMA, prose

CLASHES = ["size", "target", "copies", "source_size", "_size", "_source", "_text", "_row", "row", "document", "chosen", "text_hash"]


@pytest.fixture(scope="module")
def labelled_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("labels"))
    # Labels made up for the test: every third document is toxic.
    labels = [(i, int(i % 3 > 0), int(i % 3 == 0)) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder


@pytest.mark.parametrize("empty", [False, True])
def test_stages_keep_columns_that_clash(spark, labelled_dir, rows, empty):
    schema = SCHEMA + "".join(f", {name} string" for name in CLASHES)
    docs = spark.createDataFrame([] if empty else [(*row, *CLASHES) for row in rows], schema)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, labelled_dir)
        assert left.columns == docs.columns
        found = left.collect()
        assert bool(found) != empty, name
        assert all(tuple(r)[5:] == tuple(CLASHES) for r in found)
    assert (corpus_pipeline.STAGES[-1][1](spark, docs, labelled_dir).count() == 0) == empty


def test_repeated_ids_with_different_texts(spark):
    near, other = prose(1, 400), prose(2, 50)
    rows = [(1, near), (2, near), (2, other), (2, other), (3, other), (None, near), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, text, "en", "s", None) for i, text in rows], SCHEMA)
    kept = sorted(((r.doc_id or 0, r.text) for r in keep_one_per_group(docs).collect()), key=str)
    assert kept == sorted([(0, near), (1, near), (2, other), (4, None)], key=str)
