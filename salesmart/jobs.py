"""Runnable jobs: each takes a Spark session and a data folder and returns a DataFrame.

A data folder holds the Parquet tables ``src1_mock_data`` and ``src2_mock_data``
(the two staging tables) and ``csv_files`` / ``csv_rows`` (the export files and
their records). The star, the eighteen reports and the loaders save their tables
in the warehouse database and return the saved rows; the other jobs return a
lazy DataFrame.
"""

from __future__ import annotations

import warnings
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans import (activity, analytics, baskets, customers, deliveries, estimates, forecast, loading, quality,
                             refresh, reports, spelling, star, upkeep)
from salesmart.plans import store_keys as permanent_keys
from salesmart.session import work_dir
from salesmart.sources import files as files_source
from salesmart.sources.staging import read_staging, read_table
from salesmart.sources.tables import Warehouse


class StarInputs:
    """The star schema of one data folder, built lazily and shared by report jobs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.sources = read_staging(spark, data_dir)

    @cached_property
    def stores(self) -> DataFrame:
        return star.dim_stores(self.sources)

    @property
    def fact(self) -> DataFrame:
        # Reports never read sale_id, so they use the facts without numbering them.
        return star.fact_rows(self.sources, self.stores)

    @property
    def products(self) -> DataFrame:
        return star.dim_products(self.sources)

    @property
    def customers(self) -> DataFrame:
        return star.dim_customers(self.sources)


# The warehouse's database: set this to keep several warehouses in one catalog.
DATABASE_SETTING = "spark.salesmart.database"


def _warehouse(spark: SparkSession) -> Warehouse:
    """The one database that all jobs save to; each run replaces the tables it builds."""
    return Warehouse(spark, work_dir(spark, "warehouse"), spark.conf.get(DATABASE_SETTING, "salesmart")).ensure()


# Star schema: each job replaces its table and returns the saved rows --------

def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warehouse(spark).replace_table(star.dim_customers(read_staging(spark, data_dir)), "dim_customers")


def dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warehouse(spark).replace_table(star.dim_sellers(read_staging(spark, data_dir)), "dim_sellers")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warehouse(spark).replace_table(star.dim_products(read_staging(spark, data_dir)), "dim_products")


def dim_customers_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_customers_dedup(read_staging(spark, data_dir))


def dim_products_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.dim_products_dedup(read_staging(spark, data_dir))


def dim_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warehouse(spark).replace_table(star.dim_stores(read_staging(spark, data_dir)), "dim_stores")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _warehouse(spark).replace_table(star.dim_date(read_staging(spark, data_dir)), "dim_date")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact, looked up in the store dimension saved just before it."""
    fact = star.fact_sales(read_staging(spark, data_dir), dim_stores(spark, data_dir))
    return _warehouse(spark).replace_table(fact, "fact_sales")


# Reports: each job replaces its table and returns the saved rows -------------

def _report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return reports.save_report(name, partial(getattr, StarInputs(spark, data_dir)), _warehouse(spark))


def rpt_top_10_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "rpt_top_10_products")


def rpt_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "rpt_revenue_by_category")


def rpt_top_10_products_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top products with each sale counted once, through the deduplicated product dimension."""
    s = StarInputs(spark, data_dir)
    return reports.top_10_products(s.fact, star.dim_products_dedup(s.sources))


def customer_id_conflicts_by_source_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.customer_id_conflicts_by_source_pair(star.dim_customers(read_staging(spark, data_dir)))


def rpt_revenue_by_category_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StarInputs(spark, data_dir)
    revenue = reports.revenue_by_category_dedup(s.fact, star.dim_products_dedup(s.sources))
    return revenue.orderBy(*reports.listing("rpt_revenue_by_category"))


def rpt_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "rpt_product_ratings")


def rpt_top_10_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "rpt_top_10_customers")


def rpt_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "rpt_customers_by_country")


def rpt_customer_avg_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "rpt_customer_avg_check")


def rpt_sales_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "rpt_sales_trends")


def rpt_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    rpt_sales_trends(spark, data_dir)
    return _report(spark, data_dir, "rpt_period_comparison")


def rpt_avg_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    rpt_sales_trends(spark, data_dir)
    return _report(spark, data_dir, "rpt_avg_order_size")


def rpt_top_5_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "rpt_top_5_stores")


def rpt_sales_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "rpt_sales_by_location")


def rpt_store_avg_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "rpt_store_avg_check")


def rpt_top_5_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "rpt_top_5_suppliers")


def rpt_supplier_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "rpt_supplier_avg_price")


def rpt_sales_by_supplier_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "rpt_sales_by_supplier_country")


def rpt_top_bottom_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "rpt_top_bottom_rated")


def rpt_rating_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "rpt_rating_vs_sales")


def rpt_most_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report(spark, data_dir, "rpt_most_reviewed")


# Sales analytics ---------------------------------------------------------

def rpt_revenue_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.revenue_by_season(read_staging(spark, data_dir))


def rpt_revenue_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.revenue_by_weekday(read_staging(spark, data_dir))


def rpt_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_sellers(read_staging(spark, data_dir))


def rpt_revenue_by_pet_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.revenue_by_pet_type(read_staging(spark, data_dir))


def rpt_category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_monthly_growth(read_staging(spark, data_dir))


def rpt_rolling_3_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rolling_3_month_revenue(read_staging(spark, data_dir))


def rpt_top_3_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_3_products_per_category(read_staging(spark, data_dir))


def rpt_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customer_rfm(read_staging(spark, data_dir))


def rpt_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cohort_retention(read_staging(spark, data_dir))


def rpt_store_rank_in_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.store_rank_in_country(read_staging(spark, data_dir))


def rpt_yoy_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.yoy_category_growth(read_staging(spark, data_dir))


def rpt_customer_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customer_age_bands(read_staging(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_price_history(read_staging(spark, data_dir))


# Estimates and customer analytics ----------------------------------------

def approx_distinct_customers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_distinct_customers_by_country(read_staging(spark, data_dir))


def approx_sale_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_sale_price_quantiles(read_staging(spark, data_dir))


def approx_top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_top_stores(read_staging(spark, data_dir))


def sample_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.sample_sales_by_country(read_staging(spark, data_dir))


def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_identity_resolution(read_staging(spark, data_dir))


def customer_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_segments_kmeans(read_staging(spark, data_dir))


def dim_customers_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_history(read_staging(spark, data_dir))


def sales_with_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.sales_as_of(read_staging(spark, data_dir))


def rpt_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saves the monthly customer bitmaps and reports from them."""
    monthly = activity.monthly_customers(read_staging(spark, data_dir))
    return activity.active_customers(_warehouse(spark).replace_table(monthly, "monthly_customers"))


def also_bought_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.also_bought(read_staging(spark, data_dir))


def revenue_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.revenue_trend_forecast(read_staging(spark, data_dir))


# Data quality ------------------------------------------------------------

def customer_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.customer_id_conflicts(star.dim_customers(read_staging(spark, data_dir)))


def store_lookup_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = read_staging(spark, data_dir)
    return quality.store_lookup_ambiguity(sources, star.dim_stores(sources))


def store_spelling_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spelling.store_spelling_fixes(read_staging(spark, data_dir))


def duplicate_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_staging_rows(read_staging(spark, data_dir))


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.staging_column_profile(read_staging(spark, data_dir))


def price_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.price_consistency(read_staging(spark, data_dir))


def expired_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.expired_product_sales(read_staging(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    s = StarInputs(spark, data_dir)
    return quality.revenue_reconciliation(s.sources, s.fact)


# Export files and loaders ------------------------------------------------

def _exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "csv_files"), read_table(spark, data_dir, "csv_rows")


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files, _ = _exports(spark, data_dir)
    return files_source.route_files(files)


def load_source1_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload source 1's staging table; warns with the name of the bad file that stopped the load, if any."""
    rows, first_bad = loading.load_source1_strict(*_exports(spark, data_dir))
    staged = refresh.reload_staging(rows, 1, _warehouse(spark))
    if first_bad is not None:
        warnings.warn(f"strict load stopped at {first_bad}", loading.StrictLoadWarning, stacklevel=2)
    return staged


def load_source2_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload source 2's staging table."""
    return refresh.reload_staging(loading.load_source2_lenient(_exports(spark, data_dir)[1]), 2, _warehouse(spark))


def strict_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.strict_violations(*_exports(spark, data_dir))


def late_records_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.late_records_per_file(*_exports(spark, data_dir))


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.clean_dates(_exports(spark, data_dir)[1])


def clean_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.clean_floats(_exports(spark, data_dir)[1])


def clean_ints(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.clean_ints(_exports(spark, data_dir)[1])


def clean_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.clean_strings(_exports(spark, data_dir)[1])


# Warehouse jobs that write -----------------------------------------------

def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.build_star(read_staging(spark, data_dir), _warehouse(spark))


def build_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark)
    refresh.build_star(read_staging(spark, data_dir), wh)
    return refresh.build_reports(wh)


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.full_refresh(*_exports(spark, data_dir), _warehouse(spark))


def _apply_inbox(spark: SparkSession, data_dir: str, wh: Warehouse) -> str:
    """Apply the files of the inbox to those loaded; returns the delivery's id."""
    return deliveries.apply_delivery(read_table(spark, data_dir, "inbox_files"), read_table(spark, data_dir, "inbox_rows"), wh)


def _load_exports(spark: SparkSession, data_dir: str) -> Warehouse:
    """A warehouse that holds the export files."""
    wh = _warehouse(spark)
    deliveries.start(wh)
    deliveries.apply_delivery(*_exports(spark, data_dir), wh)
    return wh


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files, then apply the inbox to them; returns the file versions now held.

    The reports are brought up to date from sums that the inbox only changes. The
    star is written anew, because sale ids are dense in the order of dates. The
    files that were refused are listed in the table ``refused_files``.
    """
    wh = _load_exports(spark, data_dir)
    _apply_inbox(spark, data_dir, wh)
    refresh.build_star(deliveries.staging(wh), wh)
    upkeep.rebuild_reports(wh, deliveries.listed(wh))
    return deliveries.held_versions(wh)


def restated_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the inbox changes each month's orders and revenue."""
    wh = _load_exports(spark, data_dir)
    return deliveries.restated_revenue(wh, _apply_inbox(spark, data_dir, wh))


def store_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permanent store keys: numbered for the export files, continued for the inbox."""
    wh = _load_exports(spark, data_dir)
    permanent_keys.start(wh)
    permanent_keys.number_new_stores(upkeep.current(wh, "store_rows", deliveries.listed(wh)), wh)
    _apply_inbox(spark, data_dir, wh)
    stores = upkeep.current(wh, "store_rows", deliveries.listed(wh))
    permanent_keys.number_new_stores(stores, wh)
    return permanent_keys.keys_with_state(stores, wh)


def refresh_from_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild everything from a folder of exported CSV files; returns the log of the run."""
    return refresh.refresh_from_csv_folder(spark, folder, _warehouse(spark))


def fact_sales_export_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh.export_fact_by_month(fact_sales(spark, data_dir), _warehouse(spark))


def jdbc_staging_roundtrip(spark: SparkSession, data_dir: str, url: str | None = None,
                           table: str = "MOCK_DATA", num_partitions: int = 4) -> DataFrame:
    """Append source-1 staging to a JDBC table and read it back in ranges of id.

    Without ``url`` the job uses an embedded in-memory database that only this
    process can see, which serves for trying the job out.
    """
    from salesmart.sources import jdbc
    embedded = url is None
    target = url or f"jdbc:derby:memory:salesmart_{work_dir(spark, 'jdbc').rsplit('-', 1)[-1]};create=true"
    rows = read_staging(spark, data_dir)[1]
    jdbc.jdbc_append(rows, target, table, declare_text=not embedded)
    return jdbc.jdbc_read_ranges(spark, target, table, "id", num_partitions)


def build_star_from_databases(spark: SparkSession, source_urls: dict[int, str], warehouse_url: str,
                              table: str = "mock_data", num_partitions: int = 4) -> DataFrame:
    """Build the star from two source databases into a warehouse database; returns the fact read back."""
    from salesmart.sources import jdbc
    sources = {tag: jdbc.jdbc_read_ranges(spark, url, table, "id", num_partitions)
               for tag, url in source_urls.items()}
    return refresh.build_star_over_jdbc(sources, warehouse_url)
