"""Rows that the text tests share."""

from __future__ import annotations

import random

import pytest
from hypothesis import settings

settings.register_profile("text", deadline=None)
settings.load_profile("text")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "sta", "tor", "ve") for b in ("ba", "den", "fi", "gor", "li", "sun")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Documents with NULLs, empty and long texts, repeated rows and copies."""
    made = [(i, prose(i, 20 + 7 * i), "en", f"s{i % 4}", None) for i in range(40)]
    made += [(40, None, None, None, None), (41, "", "en", "s1", 0), (42, " \t\n", "de", None, 3),
             (43, prose(3, 41), "en", "s0", None), (44, prose(3, 41).upper(), "en", "s0", None),
             (45, "é" * 70_000, "fr", "s2", None), (46, prose(46, 30_000), "en", "s3", None),
             (47, "one", "en", "s3", 3), (48, "one two", "en", "s3", 7)]
    return [*made, made[5], made[5]]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
