"""Deliveries applied to a loaded warehouse."""

from __future__ import annotations

import collections
import datetime

import pytest
from pyspark.sql import functions as F

from salesmart.plans import deliveries
from salesmart.plans.loading import strict_violations
from salesmart.session import work_dir
from salesmart.sources.files import route_files
from salesmart.sources.staging import read_table
from salesmart.sources.tables import Warehouse


@pytest.fixture
def warehouse(spark):
    location = work_dir(spark, "test-deliveries")
    wh = Warehouse(spark, location, database="deliveries_" + location.rsplit("-", 1)[-1]).ensure()
    deliveries.start(wh)
    return wh


def _held(wh):
    return {r.file_name: (r.modified_at, r.rows) for r in deliveries.held_versions(wh).collect()}


def test_newest_sound_version_is_held(spark, sf001, warehouse):
    want = {}
    for kind in ("csv", "inbox"):
        files, records = read_table(spark, sf001, f"{kind}_files"), read_table(spark, sf001, f"{kind}_rows")
        deliveries.apply_delivery(files, records, warehouse)
        broken = {r.file_name for r in strict_violations(files, records, sources=(1,)).collect()}
        sizes = collections.Counter(r.file_name for r in records.select("file_name").collect())
        for f in route_files(files).join(files, "file_name").where("source IS NOT NULL").collect():
            if f.file_name not in broken and (f.file_name not in want or f.modified_at > want[f.file_name][0]):
                want[f.file_name] = (f.modified_at, sizes[f.file_name])
    assert _held(warehouse) == want
    refused = warehouse.read(deliveries.REFUSED).count()
    assert refused > 0
    deliveries.apply_delivery(files, records, warehouse)
    assert _held(warehouse) == want
    assert warehouse.read(deliveries.REFUSED).count() == refused
    assert sum(df.count() for df in deliveries.staging(warehouse).values()) == sum(n for _, n in want.values())


def test_only_a_later_version_replaces(spark, sf001, warehouse):
    name = "exports/b0000000/MOCK_DATA (5).csv"
    files = read_table(spark, sf001, "csv_files").where(F.col("file_name") == name)
    records = read_table(spark, sf001, "csv_rows").where(F.col("file_name") == name)
    deliveries.apply_delivery(files, records, warehouse)
    first = _held(warehouse)
    # Versions made up for the test: exported again without records, at three times.
    for seconds, replaced in ((-1, False), (0, False), (1, True)):
        again = files.withColumn("modified_at", F.col("modified_at") + F.lit(datetime.timedelta(seconds=seconds)))
        deliveries.apply_delivery(again, records.limit(0), warehouse)
        assert (_held(warehouse) != first) == replaced
    assert _held(warehouse)[name][1] == 0
