from __future__ import annotations

import re
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesmart.llm.secret_scan import KINDS, find_secrets, secret_spans


def by_pattern(text: str) -> list[tuple[str, int, int]]:
    """The plain kinds by running each pattern over the whole text."""
    assign = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", m.start(), m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


PIECES = ["password", "Token", "api_key", "APIKEY", "secret", "passwd", "=", ": ", '"', "'", " ", "AKIA", "ABC123" * 3,
          "0a1b2c3d" * 3, "abcdef", "é", "ſecret", "\U0001f600", "İ", "x", "\n"]


@given(st.lists(st.sampled_from(PIECES), max_size=30).map("".join))
def test_equals_plain_patterns(text):
    assert [s for s in find_secrets(text) if s[0] in KINDS[:3]] == by_pattern(text)


def base62(value: int) -> str:
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    return "".join(digits[value // 62 ** i % 62] for i in range(5, -1, -1))


@pytest.mark.parametrize(("prefix", "kind"), [("ghp_", "github"), ("ghs_", "github"), ("npm_", "npm")])
def test_checksum_decides(prefix, kind):
    body = "Ab3" * 10  # a made-up token, not a real credential
    good = prefix + body + base62(zlib.crc32(body.encode()))
    assert find_secrets(f"é {good}.") == [(kind, 2, 2 + len(good))]
    assert find_secrets(f"é {prefix}{body}000000.") == []


def test_column_handles_odd_texts(spark):
    made_up = "token = 0123456789abcdef01234567"
    df = spark.createDataFrame([(1, None), (2, ""), (3, made_up), (3, made_up), (4, "x" * 300_000 + made_up)], "id long, text string")
    found = {r["id"]: [tuple(s) for s in r["s"]] for r in df.select("id", secret_spans(F.col("text")).alias("s")).collect()}
    assert found == {1: [], 2: [], 3: [("assign", 0, 32), ("hex", 8, 32)],
                     4: [("assign", 300_000, 300_032), ("hex", 300_008, 300_032)]}
    assert df.limit(0).select(secret_spans(F.col("text"))).count() == 0
