"""Whole-warehouse jobs: saved tables, reruns, failure stops and the partitioned export."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import refresh, reports, star
from salesmart.plans.loading import StrictLoadError
from salesmart.session import work_dir
from salesmart.sources.staging import read_staging, read_table
from salesmart.sources.tables import Warehouse


def _bag(df):
    return collections.Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def warehouse(spark, sf001):
    loc = work_dir(spark, "test-wh")
    wh = Warehouse(spark, loc, database="salesmart_test_" + loc.rsplit("-", 1)[-1]).ensure()
    counts = {r.table_name: r.row_count for r in refresh.build_star(read_staging(spark, sf001), wh).collect()}
    return wh, counts


def test_star_counts_and_rerun(spark, sf001, warehouse):
    wh, counts = warehouse
    assert set(counts) == set(refresh.STAR_TABLES)
    sources = read_staging(spark, sf001)
    assert counts["dim_customers"] == star.dim_customers(sources).count()
    before = {t: _bag(wh.read(t)) for t in refresh.STAR_TABLES}
    refresh.build_star(sources, wh)
    assert before == {t: _bag(wh.read(t)) for t in refresh.STAR_TABLES}


def test_reports_from_saved_star(spark, sf001, warehouse):
    wh, _ = warehouse
    counts = {r.table_name: r.row_count for r in refresh.build_reports(wh).collect()}
    assert len(counts) == 18
    assert counts["rpt_top_bottom_rated"] == wh.read("rpt_top_bottom_rated").count() <= 10
    trends = wh.read("rpt_sales_trends")
    total = trends.agg(F.sum("total_revenue")).first()[0]
    assert total == wh.read("fact_sales").agg(F.sum("sale_total_price")).first()[0]
    assert _bag(wh.read("rpt_avg_order_size")) == _bag(jobs.rpt_avg_order_size(spark, sf001))


def test_reports_start_from_sums_and_equal_those_over_all_rows(warehouse, monkeypatch):
    wh, counts = warehouse
    save, facts = reports.save_report, {}

    def spy(name, star_table, wh):
        facts[name] = star_table("fact").count()
        return save(name, star_table, wh)

    monkeypatch.setattr(reports, "save_report", spy)
    refresh.build_reports(wh)
    assert len(facts) == 18 and max(facts.values()) < counts["fact_sales"]
    summed = {name: _bag(wh.read(name)) for name in reports.REPORTS}
    tables = {"fact": "fact_sales", "products": "dim_products", "customers": "dim_customers", "stores": "dim_stores"}
    for name in reports.REPORTS:
        assert _bag(save(name, lambda table: wh.read(tables[table]), wh)) == summed[name], name


def test_fact_export_reads_back_exactly(warehouse):
    wh, _ = warehouse
    for _ in range(2):
        per_folder = refresh.export_fact_by_month(wh.read("fact_sales"), wh)
        assert per_folder.agg(F.sum("rows")).first()[0] == wh.read("fact_sales").count()
        assert _bag(wh.read(refresh.FACT_EXPORT).select(*star.FACT_COLUMNS)) == _bag(wh.read("fact_sales"))


def test_jobs_share_one_warehouse(spark, sf001):
    first = _bag(jobs.rpt_period_comparison(spark, sf001))
    databases = {d.name for d in spark.catalog.listDatabases()}
    assert _bag(jobs.rpt_period_comparison(spark, sf001)) == first
    assert {d.name for d in spark.catalog.listDatabases()} == databases
    assert _bag(spark.table("salesmart.rpt_period_comparison")) == first
    assert spark.catalog.tableExists("salesmart.rpt_sales_trends")


def test_full_refresh_twice_is_stable(spark, sf001):
    loc = work_dir(spark, "test-refresh")
    wh = Warehouse(spark, loc, database="salesmart_refresh_" + loc.rsplit("-", 1)[-1])
    files, records = read_table(spark, sf001, "csv_files"), read_table(spark, sf001, "csv_rows")
    first = _bag(refresh.full_refresh(files, records, wh))
    assert len(first) == 26
    assert _bag(refresh.full_refresh(files, records, wh)) == first


def test_strict_failure_stops_the_refresh(spark, sf001):
    files = read_table(spark, sf001, "csv_files")
    # A record made up for the test: a junk quantity in the first source-1 file.
    records = read_table(spark, sf001, "csv_rows")
    first1 = "exports/b0000000/MOCK_DATA (1).csv"
    bad = records.where(F.col("file_name") == first1).limit(1).withColumn("sale_quantity", F.lit("abc"))
    loc = work_dir(spark, "test-fail")
    wh = Warehouse(spark, loc, database="salesmart_fail_" + loc.rsplit("-", 1)[-1])
    with pytest.raises(StrictLoadError) as err:
        refresh.full_refresh(files, records.unionByName(bad), wh)
    assert err.value.file_name == first1
    assert not spark.catalog.tableExists("fact_sales", wh.database)
    assert wh.read("staging_source1").count() < records.count()


def test_jdbc_roundtrip_keeps_every_row(spark, sf001):
    got = jobs.jdbc_staging_roundtrip(spark, sf001)
    want = read_staging(spark, sf001)[1]
    assert _bag(got) == _bag(want)
