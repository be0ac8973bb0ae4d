"""What deliveries keep current: report sums, restated months and store keys."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import deliveries, refresh, reports, upkeep
from salesmart.session import work_dir
from salesmart.sources.staging import read_table
from salesmart.sources.tables import Warehouse


def _bag(df):
    return collections.Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def delivered(spark, sf001):
    """A warehouse with both deliveries applied, the id of the second, and the staging rows before it."""
    location = work_dir(spark, "test-upkeep")
    wh = Warehouse(spark, location, database="upkeep_" + location.rsplit("-", 1)[-1]).ensure()
    deliveries.start(wh)
    deliveries.apply_delivery(read_table(spark, sf001, "csv_files"), read_table(spark, sf001, "csv_rows"), wh)
    before = {source: df.checkpoint() for source, df in deliveries.staging(wh).items()}
    last = deliveries.apply_delivery(read_table(spark, sf001, "inbox_files"), read_table(spark, sf001, "inbox_rows"), wh)
    return wh, last, before


def _months(sources):
    out = collections.defaultdict(lambda: [0, 0])
    for source, df in sources.items():
        for day, total in df.select("sale_date", "sale_total_price").collect():
            month = out[source, day and day.replace(day=1)]
            month[0] += 1
            month[1] += total or 0
    return out


def test_restated_months(delivered):
    wh, last, before = delivered
    old, new = _months(before), _months(deliveries.staging(wh))
    rows = deliveries.restated_revenue(wh, last).collect()
    assert len(rows) == len(set(old) | set(new))
    for r in rows:
        key = r.source, r.month
        assert [r.orders_before, r.revenue_before] == old[key] and [r.orders_after, r.revenue_after] == new[key]
        assert r.revenue_after == r.revenue_before + r.from_new_files + r.from_replaced_files
    assert any(r.from_new_files for r in rows) and any(r.from_replaced_files for r in rows)


def test_reports_from_sums_equal_a_rebuild(delivered):
    wh, _, _ = delivered
    upkeep.rebuild_reports(wh, deliveries.listed(wh))
    from_sums = {name: _bag(wh.read(name)) for name in reports.REPORTS}
    versions = _bag(deliveries.held_versions(wh))
    refresh.build_star(deliveries.staging(wh), wh)
    refresh.build_reports(wh)
    for name in reports.REPORTS:
        assert _bag(wh.read(name)) == from_sums[name], name
    size = wh.read(deliveries.RECORDS).count()
    sums = _bag(upkeep.current(wh, "product_sales", deliveries.listed(wh)))
    deliveries.drop_replaced_versions(wh)
    assert wh.read(deliveries.RECORDS).count() < size
    assert _bag(upkeep.current(wh, "product_sales", deliveries.listed(wh))) == sums
    assert _bag(deliveries.held_versions(wh)) == versions


def test_store_keys_stay(spark, sf001, delivered):
    wh, _, before = delivered

    def stores(sources):
        return {tuple(r) for df in sources.values() for r in df.select("store_name", "store_city", "store_country").collect() if r[0] is not None}

    def order(store):
        return [(c is None, (c or "").encode()) for c in store]

    first, second = stores(before), stores(deliveries.staging(wh))
    numbered = sorted(first, key=order) + sorted(second - first, key=order)
    expected = {(i, *store, 1 if store in first else 2, store in second) for i, store in enumerate(numbered, 1)}
    keys = jobs.store_keys(spark, sf001)
    assert {tuple(r) for r in keys.collect()} == expected
    assert keys.where(F.col("first_load") == 2).count() == len(second - first)
