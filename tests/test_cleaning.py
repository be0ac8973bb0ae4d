"""Lenient cleaners against plain-Python statements of their rules, over all raw values plus odd ones."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from salesmart.functions import cleaning as C
from salesmart.plans import loading
from salesmart.sources.staging import read_table
from tests import rules

# Odd raw values made up for the test: padding, junk, Unicode blanks, edge dates.
ODD = [None, "", " ", "\t", " ", " ", " a ", "abc", "N/A", "1,5", "1d", "1_000", "1__0", "_1", "nan",
       "-NaN", "inf", "-Infinity", "+inf", "3.9", "-3.9", "1e3", " 7 ", ".5", "5.", "1e400", "2147483647",
       "2147483648", "-2147483649", "12.5.1", "1/2/2021", "2021-1-2", "1/2/21", "13/2/2021", "1/2/68", "1/2/69",
       "2/29/00", "13/2/21", "2/30/2021", "1/2/2021 ", "31.12.2021", "2021-02-29", "0:1"]


@pytest.fixture(scope="module")
def raws(spark, sf01, data_root):
    import os
    values = set(ODD)
    for folder in (sf01, os.path.join(data_root, "odd")):
        rows = read_table(spark, folder, "csv_rows")
        for r in rows.select(F.explode(F.array(*[F.col(c) for c in rows.columns if c != "file_name"]))).distinct().collect():
            values.add(r[0])
    return sorted(values, key=lambda v: (v is None, v or ""))


def _apply(spark, raws, fn):
    df = spark.createDataFrame([(v,) for v in raws], "raw string")
    return {r[0]: r[1] for r in df.select("raw", fn(F.col("raw"))).collect()}


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("fn,ref", [(C.clean_float, rules.clean_float), (C.clean_int, rules.clean_int),
                                    (C.clean_string, rules.clean_string), (C.clean_date, rules.clean_date)],
                         ids=["float", "int", "string", "date"])
def test_cleaner_matches_rule(spark, raws, fn, ref):
    got = _apply(spark, raws, fn)
    bad = [(r, got[r], ref(r)) for r in raws if not _same(got[r], ref(r))]
    assert not bad, bad[:10]


def test_fixture_cases(spark):
    got = _apply(spark, ["1/2/2021", "13/2/2021", "1/2/68", "1/2/69", "2/29/00", "2/30/2021"], C.clean_date)
    assert got["1/2/2021"] == datetime.date(2021, 1, 2)
    assert got["13/2/2021"] == datetime.date(2021, 2, 13)
    assert got["1/2/68"] == datetime.date(2068, 1, 2) and got["1/2/69"] == datetime.date(1969, 1, 2)
    assert got["2/29/00"] == datetime.date(2000, 2, 29) and got["2/30/2021"] is None


def test_decimal_conversion(spark, raws):
    got = _apply(spark, raws, lambda c: C.clean_decimal(c, 10, 2))
    bad = [(r, got[r], rules.clean_decimal(r, 2, 10)) for r in raws if got[r] != rules.clean_decimal(r, 2, 10)]
    assert not bad, bad[:10]


def test_cleaner_jobs_cover_every_raw_value(spark, sf01):
    rows = read_table(spark, sf01, "csv_rows")
    dates = loading.clean_dates(rows)
    assert dates.count() == dates.select("raw").distinct().count()
    assert dates.where(F.col("raw").isNull()).count() <= 1


def test_line_breaks_and_very_long_numbers(spark):
    """Made-up fields: a date followed by a line break, and numbers of 20,000 digits."""
    rows = [("1/2/2021\n",), ("1" * 20_000,), ("0." + "1" * 20_000,)]
    c = F.col("raw")
    got = spark.createDataFrame(rows, "raw string").select(
        C.clean_date(c), C.clean_float(c), C.clean_int(c), C.strict_decimal_ok(c)).collect()
    assert [r[0] for r in got] == [None] * 3
    assert [r[1] for r in got] == [0.0, float("inf"), float("0." + "1" * 20)]
    assert [r[2] for r in got] == [0, 0, 0]
