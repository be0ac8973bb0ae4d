"""Strict and lenient loaders and the validation report against plain-Python rules."""

from __future__ import annotations

import collections
import time

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import loading
from salesmart.schema import DATE_FIELDS, DECIMAL_FIELDS, FIELDS, INT_FIELDS, text_limit
from salesmart.sources.files import route
from salesmart.sources.staging import read_table
from tests import rules


def _routes(spark, folder):
    return {r.file_name: r.source for r in jobs.route_files(spark, folder).collect()}


def _records(spark, folder):
    return [r.asDict() for r in read_table(spark, folder, "csv_rows").collect()]


def _headers(spark, folder):
    return {r.file_name: r.header for r in read_table(spark, folder, "csv_files").collect()}


def _strict_row(rec):
    out, reasons = [], []
    for f in FIELDS:
        raw = rec[f]
        if f in INT_FIELDS:
            v, why = rules.strict_int(raw)
        elif f in DECIMAL_FIELDS:
            p, s = DECIMAL_FIELDS[f]
            v, why = rules.strict_decimal(raw, p, s)
        elif f in DATE_FIELDS:
            v, why = rules.strict_date(raw)
        else:
            limit = text_limit(f)
            v, why = raw, ("too_long" if raw is not None and limit is not None and len(raw) > limit else None)
        out.append(v)
        if why:
            reasons.append((f, raw, why))
    return tuple(out), reasons


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_strict_violations_match_rules(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    routes, headers = _routes(spark, folder), _headers(spark, folder)
    expected = collections.Counter()
    counts = collections.Counter()
    for rec in _records(spark, folder):
        if routes.get(rec["file_name"]) is None:
            continue
        counts[rec["file_name"]] += 1
        for f, raw, why in _strict_row(rec)[1]:
            expected[(rec["file_name"], f, raw, why)] += 1
    for name, header in headers.items():
        if routes.get(name) is not None:
            for f in FIELDS:
                if f not in header:
                    expected[(name, f, None, "missing_column")] = counts[name]
    got = {(r.file_name, r.column_name, r.value, r.reason): r.records
           for r in jobs.strict_violations(spark, folder).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_strict_load_stops_at_first_bad_file(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    routes, headers = _routes(spark, folder), _headers(spark, folder)
    by_file = collections.defaultdict(list)
    for rec in _records(spark, folder):
        by_file[rec["file_name"]].append(rec)
    expected = collections.Counter()
    for name in sorted(n for n, s in routes.items() if s == 1):
        typed = [_strict_row(r) for r in by_file[name]]
        if any(f not in headers[name] for f in FIELDS) or any(reasons for _, reasons in typed):
            break
        expected.update(row for row, _ in typed)
    got = collections.Counter(tuple(r) for r in jobs.load_source1_strict(spark, folder).collect())
    assert got == expected


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_lenient_load_matches_rules(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    routes = _routes(spark, folder)
    expected = collections.Counter()
    for rec in _records(spark, folder):
        if routes.get(rec["file_name"]) != 2:
            continue
        row = []
        for f in FIELDS:
            raw = rec[f]
            if f in INT_FIELDS:
                row.append(rules.clean_int(raw))
            elif f in DECIMAL_FIELDS:
                p, s = DECIMAL_FIELDS[f]
                row.append(rules.clean_decimal(raw, s, p))
            elif f in DATE_FIELDS:
                row.append(rules.clean_date(raw))
            else:
                row.append(rules.clean_string(raw))
        expected[tuple(row)] += 1
    got = collections.Counter(tuple(r) for r in jobs.load_source2_lenient(spark, folder).collect())
    assert got == expected


def test_late_records_per_file(spark, sf01):
    files = read_table(spark, sf01, "csv_files")
    out = loading.late_records_per_file(files, read_table(spark, sf01, "csv_rows"))
    assert out.count() == files.count()
    total = out.agg(F.sum("records")).first()[0]
    assert total == read_table(spark, sf01, "csv_rows").count()


def test_strict_load_names_the_bad_file(spark):
    """Made-up files: the second one holds a word where a number belongs."""
    header = list(FIELDS)
    files = spark.createDataFrame([(f"exports/{b}/MOCK_DATA.csv", header) for b in "abc"], "file_name string, header array<string>")
    good = {f: "1/2/2021" if f in DATE_FIELDS else "1" for f in FIELDS}
    rows = [{"file_name": f"exports/{b}/MOCK_DATA.csv", **good, "product_price": price} for b, price in zip("abc", ["1", "x", "1"], strict=True)]
    records = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["file_name", *FIELDS]))
    loaded, bad = loading.load_source1_strict(files, records)
    assert (loaded.count(), bad) == (1, "exports/b/MOCK_DATA.csv")


def test_lateness_is_the_same_in_every_time_zone(spark, sf001):
    found = []
    for zone in ("UTC", "Pacific/Kiritimati", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            found.append([tuple(r) for r in jobs.late_records_per_file(spark, sf001).collect()])
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found[0] == found[1] == found[2]


def test_routing_time_grows_with_the_length_of_a_path(spark):
    paths = spark.range(1).select(F.concat(F.repeat(F.lit("a"), 200_000), F.lit("/MOCK_DATA (2).csv")).alias("path"))
    start = time.perf_counter()
    assert paths.select(route("path")).first()[0] == 1
    assert time.perf_counter() - start < 20
