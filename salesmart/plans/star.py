"""Star schema: five dimensions and one sales fact over both staging tables.

Customer, seller and product dimensions keep one row per staging row that
names the entity (no deduplication), so an id can have several rows; the
``*_dedup`` variants keep one row per (id, source). Stores are distinct
(name, city, country) triples; dates are the distinct observed sale dates.
Facts are the staging rows with a customer, looked up in the store dimension
on (name, city) only, so a pair present in two countries yields two facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import season, weekday_name
from salesmart.functions.money import full_name
from salesmart.operators.dedup import first_per_key
from salesmart.operators.keys import dense_ids
from salesmart.sources.staging import tagged_union

CUSTOMER_COLUMNS = [
    "customer_id", "source", "customer_first_name", "customer_last_name", "customer_full_name",
    "customer_age", "customer_email", "customer_country", "customer_postal_code",
    "customer_pet_type", "customer_pet_name", "customer_pet_breed",
]
SELLER_COLUMNS = [
    "seller_id", "source", "seller_first_name", "seller_last_name", "seller_full_name",
    "seller_email", "seller_country", "seller_postal_code",
]
PRODUCT_COLUMNS = [
    "product_id", "source", "product_name", "product_category", "product_price",
    "product_rating", "product_reviews", "supplier_name", "supplier_country",
]
STORE_COLUMNS = ["store_id", "store_name", "store_city", "store_country"]
DATE_COLUMNS = ["date_id", "year", "month", "day", "quarter", "day_of_week", "season"]
FACT_COLUMNS = [
    "sale_id", "customer_id", "customer_source", "seller_id", "seller_source", "product_id",
    "product_source", "store_id", "date_id", "sale_quantity", "sale_total_price",
]
# The order that numbers the facts (sale_id), after date_id.
FACT_ORDER = FACT_COLUMNS[1:]
FACT_ORDER = ["date_id"] + [c for c in FACT_ORDER if c != "date_id"]

UNKNOWN_STORE = -1


def _text(c: str) -> F.Column:
    return F.col(c).cast("string")


def dim_customers(sources: dict[int, DataFrame]) -> DataFrame:
    """One row per staging row with a customer id, ids and age as text, plus the full name."""
    u = tagged_union(sources, [
        "sale_customer_id", "customer_first_name", "customer_last_name", "customer_age",
        "customer_email", "customer_country", "customer_postal_code", "customer_pet_type",
        "customer_pet_name", "customer_pet_breed"])
    return u.where(F.col("sale_customer_id").isNotNull()).select(
        _text("sale_customer_id").alias("customer_id"), "source",
        "customer_first_name", "customer_last_name",
        full_name(F.col("customer_first_name"), F.col("customer_last_name")).alias("customer_full_name"),
        _text("customer_age").alias("customer_age"),
        "customer_email", "customer_country", "customer_postal_code",
        "customer_pet_type", "customer_pet_name", "customer_pet_breed")


def dim_sellers(sources: dict[int, DataFrame]) -> DataFrame:
    """One row per staging row with a seller id, with the full name."""
    u = tagged_union(sources, [
        "sale_seller_id", "seller_first_name", "seller_last_name", "seller_email",
        "seller_country", "seller_postal_code"])
    return u.where(F.col("sale_seller_id").isNotNull()).select(
        _text("sale_seller_id").alias("seller_id"), "source",
        "seller_first_name", "seller_last_name",
        full_name(F.col("seller_first_name"), F.col("seller_last_name")).alias("seller_full_name"),
        "seller_email", "seller_country", "seller_postal_code")


def dim_products(sources: dict[int, DataFrame]) -> DataFrame:
    """One row per staging row with a product id; numbers as text keep their scale ('12.50', '4.0')."""
    u = tagged_union(sources, [
        "sale_product_id", "product_name", "product_category", "product_price",
        "product_rating", "product_reviews", "supplier_name", "supplier_country"])
    return u.where(F.col("sale_product_id").isNotNull()).select(
        _text("sale_product_id").alias("product_id"), "source",
        "product_name", "product_category",
        _text("product_price").alias("product_price"),
        _text("product_rating").alias("product_rating"),
        _text("product_reviews").alias("product_reviews"),
        "supplier_name", "supplier_country")


def dim_customers_dedup(sources: dict[int, DataFrame]) -> DataFrame:
    """The customer dimension with one row per (customer_id, source)."""
    return first_per_key(dim_customers(sources), ["customer_id", "source"], CUSTOMER_COLUMNS)


def dim_products_dedup(sources: dict[int, DataFrame]) -> DataFrame:
    """The product dimension with one row per (product_id, source)."""
    return first_per_key(dim_products(sources), ["product_id", "source"], PRODUCT_COLUMNS)


def dim_stores(sources: dict[int, DataFrame]) -> DataFrame:
    """Distinct (name, city, country) with a name, numbered in that order (NULLs last)."""
    return number_stores(store_rows(sources))


def store_rows(sources: dict[int, DataFrame]) -> DataFrame:
    """Name, city and country of the store on every staging row that names one."""
    return tagged_union(sources, STORE_COLUMNS[1:]).where(F.col("store_name").isNotNull()).drop("source")


def number_stores(rows: DataFrame) -> DataFrame:
    """The store dimension from the name, city and country of stores; repeats do not matter."""
    stores = rows.select(*STORE_COLUMNS[1:]).distinct()
    order = [F.col(c).asc_nulls_last() for c in STORE_COLUMNS[1:]]
    return dense_ids(stores, order, "store_id").select(*STORE_COLUMNS)


def dim_date(sources: dict[int, DataFrame]) -> DataFrame:
    """Each distinct sale date with year, month, day, quarter, day name and season."""
    u = tagged_union(sources, ["sale_date"])
    d = F.col("date_id")
    return (u.where(F.col("sale_date").isNotNull()).select(F.col("sale_date").alias("date_id")).distinct()
            .select(d, F.year(d).cast("long").alias("year"), F.month(d).cast("long").alias("month"),
                    F.dayofmonth(d).cast("long").alias("day"), F.quarter(d).cast("long").alias("quarter"),
                    weekday_name(d).alias("day_of_week"), season(d).alias("season")))


def look_up_store(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the store id to rows that name a store and its city.

    The store lookup is a left equi-join on (name, city): NULL never matches,
    an unmatched row keeps store -1, and a pair in several countries matches
    several stores. The store dimension is small next to the sales; Spark
    broadcasts it when its measured size is under the broadcast threshold and
    otherwise shuffles both sides, with adaptive execution splitting the
    partition of a flagship store that holds a large share of the sales.
    """
    lookup = stores.select("store_id", F.col("store_name").alias("_sn"), F.col("store_city").alias("_sc"))
    joined = sales.join(lookup, (F.col("store_name") == F.col("_sn")) & (F.col("store_city") == F.col("_sc")), "left")
    return joined.withColumn("store_id", F.coalesce(F.col("store_id"), F.lit(UNKNOWN_STORE)).cast("long")).drop("_sn", "_sc")


def sales_with_stores(sources: dict[int, DataFrame]) -> DataFrame:
    """Staging rows with a customer as facts that still name their store."""
    u = tagged_union(sources, [
        "sale_customer_id", "sale_seller_id", "sale_product_id", "store_name", "store_city",
        "sale_date", "sale_quantity", "sale_total_price"])
    return u.where(F.col("sale_customer_id").isNotNull()).select(
        _text("sale_customer_id").alias("customer_id"), F.col("source").alias("customer_source"),
        _text("sale_seller_id").alias("seller_id"), F.col("source").alias("seller_source"),
        _text("sale_product_id").alias("product_id"), F.col("source").alias("product_source"),
        "store_name", "store_city", F.col("sale_date").alias("date_id"),
        "sale_quantity", "sale_total_price")


def fact_rows(sources: dict[int, DataFrame], stores: DataFrame) -> DataFrame:
    """Sales facts without sale ids: staging rows with a customer, with their store id."""
    return look_up_store(sales_with_stores(sources), stores).select(*FACT_COLUMNS[1:])


def fact_sales(sources: dict[int, DataFrame], stores: DataFrame) -> DataFrame:
    """The sales fact with dense sale ids ordered by date, ids, store, quantity and total (NULLs last)."""
    rows = fact_rows(sources, stores)
    order = [F.col(c).asc_nulls_last() for c in FACT_ORDER]
    return dense_ids(rows, order, "sale_id").select(*FACT_COLUMNS)
