"""The staging column profile against DuckDB's own counts per column."""

from __future__ import annotations

import os

import pytest

from salesmart import jobs
from salesmart.schema import DATE_FIELDS, DECIMAL_FIELDS, FIELDS, INT_FIELDS
from tests.compare import assert_same_bag


def _blank(field: str) -> str:
    if field in INT_FIELDS or field in DECIMAL_FIELDS:
        return f"{field} = 0"
    if field in DATE_FIELDS:
        return f"{field} = DATE '1970-01-01'"
    return rf"regexp_full_match({field}, '\s*')"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_counts(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip("no such data set next to the scale folders")
    sql = " UNION ALL ".join(
        f"SELECT {source} AS source, '{f}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({f}) AS nulls, "
        f"COUNT(*) FILTER ({_blank(f)}) AS blanks, COUNT(DISTINCT {f}) AS distinct_values FROM src{source}_mock_data"
        for source in (1, 2) for f in FIELDS)
    assert_same_bag(jobs.staging_column_profile(spark, path), sql, path)
