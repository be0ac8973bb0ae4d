"""Whole-warehouse jobs: rebuild the star, rebuild the reports, refresh from export files, export facts.

Each output table is replaced in full on every run, so running a job twice
on the same input writes equal tables. Steps run in dependency order and a
failing step stops the job, leaving the tables of later steps untouched.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans import reports, star, upkeep
from salesmart.plans.loading import StrictLoadError, StrictLoadWarning, load_source1_strict, load_source2_lenient
from salesmart.schema import STAGING_SCHEMA
from salesmart.session import saved
from salesmart.sources.files import read_exports, route_files
from salesmart.sources.jdbc import jdbc_replace
from salesmart.sources.tables import Warehouse

STAR_TABLES = ["dim_customers", "dim_sellers", "dim_products", "dim_stores", "dim_date", "fact_sales"]
STAGING_TABLES = {1: "staging_source1", 2: "staging_source2"}


def _counts(wh: Warehouse, tables: list[str]) -> DataFrame:
    """One (table_name, row_count) row per saved table, counted from the saved data."""
    parts = [wh.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(t).alias("table_name"), F.col("row_count").cast("long")) for t in tables]
    return reduce(lambda a, b: a.unionByName(b), parts)


def reload_staging(rows: DataFrame, source: int, wh: Warehouse) -> DataFrame:
    """Empty a source's staging table and load ``rows`` into it; returns the saved table."""
    return wh.truncate_reload(rows, STAGING_TABLES[source], STAGING_SCHEMA)


def build_star(sources: dict[int, DataFrame], wh: Warehouse) -> DataFrame:
    """Write the five dimensions and the fact; the fact uses the saved store ids."""
    wh.ensure()
    wh.replace_table(star.dim_customers(sources), "dim_customers")
    wh.replace_table(star.dim_sellers(sources), "dim_sellers")
    wh.replace_table(star.dim_products(sources), "dim_products")
    stores = wh.replace_table(star.dim_stores(sources), "dim_stores")
    wh.replace_table(star.dim_date(sources), "dim_date")
    wh.replace_table(star.fact_sales(sources, stores), "fact_sales")
    return _counts(wh, STAR_TABLES)


def build_star_over_jdbc(sources: dict[int, DataFrame], url: str) -> DataFrame:
    """Write the six star tables to an external database, replacing old ones; returns the fact read back.

    The fact is built from the stores as the database holds them.
    """
    jdbc_replace(star.dim_customers(sources), url, "dim_customers")
    jdbc_replace(star.dim_sellers(sources), url, "dim_sellers")
    jdbc_replace(star.dim_products(sources), url, "dim_products")
    stores = jdbc_replace(star.dim_stores(sources), url, "dim_stores")
    jdbc_replace(star.dim_date(sources), url, "dim_date")
    return jdbc_replace(star.fact_sales(sources, stores), url, "fact_sales")


def _report_inputs(wh: Warehouse) -> dict[str, DataFrame]:
    """The saved star summed up once for all reports, by the keys and attributes that they use."""
    fact = reports.summed_sales(wh.read("fact_sales")).withColumn("date_id", F.trunc("date_id", "month"))
    measures = [F.sum(name).alias(name) for name in ("sales", "quantity", "revenue", "priced")]
    keys = {"product_sales": ["product_id", "product_source"], "customer_sales": ["customer_id", "customer_source"],
            "month_sales": ["date_id", "store_id"]}
    inputs = {table: fact.groupBy(*by).agg(*measures) for table, by in keys.items()}
    for table, dim in (("product_rows", "dim_products"), ("customer_rows", "dim_customers")):
        inputs[table] = wh.read(dim).groupBy(*upkeep.ROW_SUMS[table]).agg(F.count(F.lit(1)).alias("rows"))
    return {table: saved(rows, "report-inputs") for table, rows in inputs.items()}


def build_reports(wh: Warehouse) -> DataFrame:
    """Write the eighteen reports from the saved star schema."""
    inputs = _report_inputs(wh) | {"stores": wh.read("dim_stores")}
    for name in reports.REPORTS:
        tables = {"fact": upkeep.facts_of(name), "products": "product_rows", "customers": "customer_rows", "stores": "stores"}
        reports.save_report(name, lambda table, tables=tables: inputs[tables[table]], wh)
    return _counts(wh, list(reports.REPORTS))


def full_refresh(files: DataFrame, records: DataFrame, wh: Warehouse) -> DataFrame:
    """Load both staging tables from the export files, then rebuild the star and the reports.

    A bad source-1 file stops the job after the files before it are loaded
    (raising ``StrictLoadError``); nothing after the strict load runs then.
    """
    wh.ensure()
    rows1, first_bad = load_source1_strict(files, records)
    s1 = reload_staging(rows1, 1, wh)
    if first_bad is not None:
        raise StrictLoadError(first_bad)
    s2 = reload_staging(load_source2_lenient(records), 2, wh)
    star_counts = build_star({1: s1, 2: s2}, wh)
    report_counts = build_reports(wh)
    return _counts(wh, list(STAGING_TABLES.values())).unionByName(star_counts).unionByName(report_counts)


def refresh_from_csv_folder(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    """Find the export files below a folder, run the full refresh on them and return its log.

    The log has a row for every file (its source and the records loaded from
    it) and for every table written. A bad source-1 file stops the run after the
    files before it; a warning names it.
    """
    records, files = read_exports(spark, folder, with_files=True)
    source = F.col("source")
    loaded = source.isNotNull()
    try:
        tables = full_refresh(files, records, wh)
    except StrictLoadError as stopped:
        warnings.warn(str(stopped), StrictLoadWarning, stacklevel=2)
        loaded = loaded & (source == 1) & (F.col("file_name") < F.lit(stopped.file_name))
        tables = _counts(wh, [STAGING_TABLES[1]])
    sizes = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
    by_file = route_files(files).join(sizes, "file_name", "left").select(
        F.lit("file").alias("kind"), F.col("file_name").alias("name"), "source",
        F.when(loaded, F.coalesce("_n", F.lit(0))).otherwise(0).cast("long").alias("rows"))
    return by_file.unionByName(tables.select(F.lit("table").alias("kind"), F.col("table_name").alias("name"),
                                             F.lit(None).cast("int").alias("source"), F.col("row_count").alias("rows")))


FACT_EXPORT = "fact_sales_by_month"


def export_fact_by_month(fact: DataFrame, wh: Warehouse) -> DataFrame:
    """Write the fact as Parquet in one folder per (year, month) of its date, replacing an earlier export.

    The folders belong to the table ``fact_sales_by_month``. Facts without a
    date go to the NULL-partition folder. Returns, per folder, the rows and
    revenue read back from the files.
    """
    d = F.col("date_id")
    # Range partitioning on (year, month, sale_id) gives each task a contiguous
    # slice of months: few files per folder, and a busy month spreads over
    # several tasks instead of landing in one.
    n = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_month = (fact.withColumn("year", F.year(d)).withColumn("month", F.month(d))
                .repartitionByRange(n, F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last(), "sale_id"))
    back = wh.replace_table(by_month, FACT_EXPORT, partition_by=("year", "month"))
    return (back.groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("sale_total_price").cast("decimal(20,2)").alias("revenue"))
            .orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last()))
