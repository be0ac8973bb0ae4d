"""The eighteen sales reports over the star schema.

The customer and product dimensions hold one row per staging row, so joining
facts to them multiplies rows: a key with d dimension rows and f facts joins
to d * f rows, and a popular key (the guest customer holds about a tenth of
all sales) would square into a huge intermediate. Reports keep those
multiplied results but never build the joined rows (eager aggregation, Yan
and Larson, VLDB 1995): facts are reduced to sums and counts per key, the
dimension to a weight (row count) per key and attribute tuple, and the join
of the two reduced sides multiplies sums by weights. Distinct counts need no
weight. Each reduction aggregates partially in every task before its
shuffle, so hot keys cost one row per task.

Facts and dimension rows may also come already summed up (``upkeep.py`` keeps such
tables current): a fact then stands for ``sales`` of them, a dimension row for ``rows``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.money import MONEY_SUM, exact_mean_cents, money_sum, percent_change
from salesmart.operators.ranking import top_k
from salesmart.plans.customers import NON_PERSON_IDS
from salesmart.sources.tables import Warehouse

UNKNOWN_STORE = -1


def _asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


# The order in which each report is listed ("-": largest first; NULLs always last).
# Saved tables keep no order, so it is applied when a report is read.
LISTED_BY = {
    "rpt_top_10_products": ["-total_quantity_sold", "product_id", "product_name", "product_category",
                            "total_revenue", "avg_rating"],
    "rpt_revenue_by_category": ["-total_revenue", "product_category"],
    "rpt_product_ratings": ["-product_rating", "product_id", "product_name", "product_category", "product_reviews"],
    "rpt_top_10_customers": ["-total_spent", "customer_id", "customer_name", "customer_country",
                             "total_orders", "avg_check"],
    "rpt_customers_by_country": ["-total_revenue", "customer_country"],
    "rpt_customer_avg_check": ["-avg_check", "customer_id", "customer_name", "customer_country"],
    "rpt_sales_trends": ["year", "month"],
    "rpt_period_comparison": ["year", "month"],
    "rpt_avg_order_size": ["year", "month"],
    "rpt_top_5_stores": ["-total_revenue", "store_name", "store_city", "store_country", "total_orders", "avg_check"],
    "rpt_sales_by_location": ["-total_revenue", "store_country", "store_city"],
    "rpt_store_avg_check": ["-avg_check", "store_name", "store_city", "store_country"],
    "rpt_top_5_suppliers": ["-total_revenue", "supplier_name", "supplier_country", "product_count", "total_quantity"],
    "rpt_supplier_avg_price": ["-avg_product_price", "supplier_name", "supplier_country"],
    "rpt_sales_by_supplier_country": ["-total_revenue", "supplier_country"],
    "rpt_rating_vs_sales": ["-rating_score"],
    "rpt_most_reviewed": ["-product_reviews", "product_id", "product_name", "product_category", "product_rating"],
}


def listing(name: str) -> list[Column]:
    """The ordering columns of a report."""
    if name == "rpt_top_bottom_rated":
        best = F.col("rating_category") == RATING_LABEL_TOP
        rating = F.when(best, -F.col("product_rating")).otherwise(F.col("product_rating"))
        return [best.desc(), rating.asc()] + _asc("product_id", "product_name", "product_category", "product_reviews")
    return [F.col(c[1:]).desc_nulls_last() if c.startswith("-") else F.col(c).asc_nulls_last()
            for c in LISTED_BY[name]]


def summed_sales(fact: DataFrame) -> DataFrame:
    """Facts with the columns sales, quantity, revenue and priced (sales with a total)."""
    if "sales" in fact.columns:
        return fact
    return fact.withColumns({"sales": F.lit(1).cast("long"), "quantity": F.col("sale_quantity").cast("long"),
                             "revenue": F.col("sale_total_price"), "priced": F.col("sale_total_price").isNotNull().cast("long")})


def summed_rows(dim: DataFrame) -> DataFrame:
    """Dimension rows with the number of rows that each stands for."""
    return dim if "rows" in dim.columns else dim.withColumn("rows", F.lit(1).cast("long"))


def fact_by_key(fact: DataFrame, id_col: str, source_col: str) -> DataFrame:
    """Facts reduced per (id, source): rows, quantity and revenue sums, non-NULL counts."""
    return summed_sales(fact).groupBy(F.col(id_col).alias("_id"), F.col(source_col).alias("_src")).agg(
        F.sum("sales").alias("_n"),
        F.sum("quantity").alias("_qty"),
        F.sum("revenue").alias("_rev"),
        F.sum("priced").alias("_n_price"))


def dim_weights(dim: DataFrame, id_col: str, attrs: list[Column], extra: list[Column] | None = None) -> DataFrame:
    """Dimension rows reduced per (id, source, attributes) to a weight ``_w``."""
    return summed_rows(dim).groupBy(F.col(id_col).alias("_id"), F.col("source").alias("_src"), *attrs).agg(
        F.sum("rows").alias("_w"), *(extra or []))


def _weighted(joined: DataFrame) -> DataFrame:
    """Per joined pair of reduced rows: the measures of all the row pairs it stands for."""
    w = F.col("_w")
    return joined.select(
        "*",
        (F.col("_n") * w).alias("_wn"),
        (F.col("_qty") * w).alias("_wqty"),
        (F.col("_rev") * w).alias("_wrev"),
        (F.col("_n_price") * w).alias("_wn_price"))


def _join_keys(dim_side: DataFrame, fact_side: DataFrame, how: str = "inner") -> DataFrame:
    return _weighted(dim_side.join(fact_side, ["_id", "_src"], how))


def _rev_total() -> Column:
    return money_sum(F.sum("_wrev"))


def _avg_check() -> Column:
    return exact_mean_cents(F.sum("_wrev"), F.sum("_wn_price"))


# Product reports ---------------------------------------------------------

def top_10_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Ten (id, name, category) groups with the largest quantity sold, with revenue and mean rating."""
    rating = F.col("product_rating").cast("decimal(3,1)")
    dim = dim_weights(products, "product_id", [F.col("product_name"), F.col("product_category")],
                      [F.sum(rating * F.col("rows")).alias("_rsum"),
                       F.sum(F.when(rating.isNotNull(), F.col("rows"))).alias("_rcnt")])
    j = _join_keys(dim, fact_by_key(fact, "product_id", "product_source"))
    g = j.groupBy(F.col("_id").alias("product_id"), "product_name", "product_category").agg(
        F.sum("_wqty").alias("total_quantity_sold"),
        _rev_total().alias("total_revenue"),
        (F.sum(F.col("_rsum") * F.col("_n")).cast("double")
         / F.sum(F.col("_rcnt") * F.col("_n")).cast("double")).alias("avg_rating"))
    g = g.select("product_id", "product_name", "product_category",
                 F.col("total_quantity_sold").cast("long").alias("total_quantity_sold"),
                 "total_revenue", F.col("avg_rating").cast("double").alias("avg_rating"))
    return top_k(g, listing("rpt_top_10_products"), 10)


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category: distinct products, quantity, revenue and mean revenue per sale."""
    dim = dim_weights(products, "product_id", [F.col("product_category")])
    j = _join_keys(dim, fact_by_key(fact, "product_id", "product_source"))
    return j.groupBy("product_category").agg(
        F.count_distinct("_id").alias("product_count"),
        F.sum("_wqty").cast("long").alias("total_quantity_sold"),
        _rev_total().alias("total_revenue"),
        _avg_check().alias("avg_revenue_per_sale"))


def revenue_by_category_dedup(fact: DataFrame, products_dedup: DataFrame) -> DataFrame:
    """Revenue by category with each sale counted once, through the deduplicated product dimension."""
    return revenue_by_category(fact, products_dedup)


def product_ratings(products: DataFrame, fact: DataFrame) -> DataFrame:
    """Every product row group with rating and reviews, and its sales; zero when unsold."""
    attrs = ["product_name", "product_category", "product_rating", "product_reviews"]
    dim = dim_weights(products, "product_id", [F.col(c) for c in attrs])
    j = dim.join(fact_by_key(fact, "product_id", "product_source"), ["_id", "_src"], "left")
    g = j.groupBy(F.col("_id").alias("product_id"), *attrs).agg(
        F.sum(F.coalesce(F.col("_qty"), F.lit(0)) * F.col("_w")).cast("long").alias("total_sold"),
        money_sum(F.sum(F.coalesce(F.col("_rev"), F.lit(0).cast(MONEY_SUM)) * F.col("_w"))).alias("total_revenue"))
    return g.select("product_id", "product_name", "product_category",
                    F.col("product_rating").cast("double").alias("product_rating"),
                    F.col("product_reviews").cast("int").alias("product_reviews"),
                    "total_sold", "total_revenue")


def top_5_suppliers(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Five (supplier name, country) groups with the largest revenue; names NULL or '' excluded."""
    named = products.where(F.col("supplier_name").isNotNull() & (F.col("supplier_name") != ""))
    dim = dim_weights(named, "product_id", [F.col("supplier_name"), F.col("supplier_country")])
    j = _join_keys(dim, fact_by_key(fact, "product_id", "product_source"))
    g = j.groupBy("supplier_name", "supplier_country").agg(
        F.count_distinct("_id").alias("product_count"),
        F.sum("_wqty").cast("long").alias("total_quantity"),
        _rev_total().alias("total_revenue"))
    return top_k(g, listing("rpt_top_5_suppliers"), 5)


def supplier_avg_price(products: DataFrame) -> DataFrame:
    """Per supplier: distinct products and the mean product price over product rows."""
    named = summed_rows(products).where(F.col("supplier_name").isNotNull() & (F.col("supplier_name") != ""))
    price = F.col("product_price").cast("decimal(10,2)")
    return named.groupBy("supplier_name", "supplier_country").agg(
        F.count_distinct("product_id").alias("product_count"),
        (F.sum(price * F.col("rows")).cast("double")
         / F.sum(F.when(price.isNotNull(), F.col("rows"))).cast("double")).alias("avg_product_price"))


def sales_by_supplier_country(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per supplier country: suppliers with sales ('' counts as a name) and their revenue."""
    placed = products.where(F.col("supplier_country").isNotNull() & (F.col("supplier_country") != ""))
    dim = dim_weights(placed, "product_id", [F.col("supplier_country"), F.col("supplier_name")])
    j = _join_keys(dim, fact_by_key(fact, "product_id", "product_source"))
    return j.groupBy("supplier_country").agg(
        F.count_distinct("supplier_name").alias("supplier_count"),
        _rev_total().alias("total_revenue"))


RATING_LABEL_TOP = "Top 5 Highest Rated"
RATING_LABEL_BOTTOM = "Bottom 5 Lowest Rated"


def _each_row(products: DataFrame, k: int) -> DataFrame:
    """Product rows one by one, as far as the first ``k`` in any order can hold them."""
    if "rows" not in products.columns:
        return products
    return products.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.least("rows", F.lit(k))))).drop("_copy", "rows")


def _rated_rows(products: DataFrame) -> DataFrame:
    return _each_row(products, 5).where(F.col("product_rating").isNotNull()).select(
        "product_id", "product_name", "product_category",
        F.col("product_rating").cast("double").alias("product_rating"),
        F.col("product_reviews").cast("int").alias("product_reviews"))


def top_rated(products: DataFrame) -> DataFrame:
    """The five highest-rated product rows, labelled."""
    ties = _asc("product_id", "product_name", "product_category", "product_reviews")
    top = top_k(_rated_rows(products), [F.col("product_rating").desc_nulls_last()] + ties, 5)
    return top.withColumn("rating_category", F.lit(RATING_LABEL_TOP))


def bottom_rated(products: DataFrame) -> DataFrame:
    """The five lowest-rated product rows, labelled."""
    ties = _asc("product_id", "product_name", "product_category", "product_reviews")
    bottom = top_k(_rated_rows(products), [F.col("product_rating").asc_nulls_last()] + ties, 5)
    return bottom.withColumn("rating_category", F.lit(RATING_LABEL_BOTTOM))


def top_bottom_rated(products: DataFrame) -> DataFrame:
    """Five highest and five lowest rated product rows; a row may be in both halves."""
    return top_rated(products).unionByName(bottom_rated(products))


def rating_vs_sales(products: DataFrame, fact: DataFrame) -> DataFrame:
    """Per rating rounded half away from zero: distinct products, mean and total quantity sold."""
    rated = products.where(F.col("product_rating").isNotNull())
    score = F.round(F.col("product_rating").cast("decimal(3,1)"), 0).cast("int")
    dim = dim_weights(rated, "product_id", [score.alias("rating_score")])
    j = dim.join(fact_by_key(fact, "product_id", "product_source"), ["_id", "_src"], "left")
    rows = F.coalesce(F.col("_n"), F.lit(1)) * F.col("_w")
    qty = F.coalesce(F.col("_qty"), F.lit(0)) * F.col("_w")
    return j.groupBy("rating_score").agg(
        F.count_distinct("_id").alias("product_count"),
        (F.sum(qty).cast("double") / F.sum(rows).cast("double")).alias("avg_quantity_sold"),
        F.sum(qty).cast("long").alias("total_quantity_sold"))


def most_reviewed(products: DataFrame) -> DataFrame:
    """The twenty product rows with the most reviews, compared as numbers."""
    rows = _each_row(products, 20).select(
        "product_id", "product_name", "product_category",
        F.col("product_rating").cast("double").alias("product_rating"),
        F.col("product_reviews").cast("int").alias("product_reviews"))
    return top_k(rows, listing("rpt_most_reviewed"), 20)


# Customer reports --------------------------------------------------------

# Parts over which the names of one shared customer id are spread.
SHARED_ID_PARTS = 64


def _customer_groups(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Reduced facts joined to the names and countries of each customer.

    The guest checkout and the unknown customer carry the names of all their
    buyers. Those rows are spread over parts, and the single reduced fact row of
    such an id is copied to each part, so that no task gets all the names.
    """
    shared = F.col("_id").isin([str(i) for i in NON_PERSON_IDS])
    dim = dim_weights(customers, "customer_id",
                      [F.col("customer_full_name").alias("customer_name"), F.col("customer_country")])
    part = F.pmod(F.xxhash64("customer_name", "customer_country"), F.lit(SHARED_ID_PARTS)).cast("int")
    parts = F.when(shared, F.sequence(F.lit(0), F.lit(SHARED_ID_PARTS - 1))).otherwise(F.array(F.lit(0)))
    by_key = fact_by_key(fact, "customer_id", "customer_source")
    return _weighted(dim.withColumn("_part", F.when(shared, part).otherwise(0))
                     .join(by_key.withColumn("_part", F.explode(parts)), ["_id", "_src", "_part"]))


def _per_customer(fact: DataFrame, customers: DataFrame) -> DataFrame:
    j = _customer_groups(fact, customers)
    return j.groupBy(F.col("_id").alias("customer_id"), "customer_name", "customer_country").agg(
        _rev_total().alias("total_spent"),
        F.sum("_wn").cast("long").alias("total_orders"),
        _avg_check().alias("avg_check"))


def top_10_customers(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Ten (id, full name, country) groups with the largest spend, with order count and average check."""
    g = _per_customer(fact, customers)
    return top_k(g.select("customer_id", "customer_name", "customer_country", "total_spent",
                          "total_orders", "avg_check"), listing("rpt_top_10_customers"), 10)


def customers_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer country: distinct customer ids, revenue and average check."""
    j = _customer_groups(fact, customers)
    return j.groupBy("customer_country").agg(
        F.count_distinct("_id").alias("customer_count"),
        _rev_total().alias("total_revenue"),
        _avg_check().alias("avg_check"))


def customer_avg_check(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Every (id, full name, country) group with average check, order count and spend."""
    g = _per_customer(fact, customers)
    return g.select("customer_id", "customer_name", "customer_country", "avg_check",
                    F.col("total_orders").alias("order_count"), "total_spent")


# Time reports ------------------------------------------------------------

def sales_trends(fact: DataFrame) -> DataFrame:
    """Per calendar (year, month) of the sale: orders, quantity, revenue, mean order value."""
    d = F.col("date_id")
    return summed_sales(fact).groupBy(F.year(d).cast("long").alias("year"), F.month(d).cast("long").alias("month")).agg(
        F.sum("sales").alias("order_count"),
        F.sum("quantity").alias("total_quantity"),
        money_sum(F.sum("revenue")).alias("total_revenue"),
        exact_mean_cents(F.sum("revenue"), F.sum("priced")).alias("avg_order_value"))


def period_comparison(trends: DataFrame) -> DataFrame:
    """Each month's revenue against the previous listed month (months without sales are skipped).

    The trends table has one row per calendar month with sales, so this
    window sees a few hundred rows however large the fact table is.
    """
    w = Window.orderBy(*_asc("year", "month"))
    prev = F.lag("total_revenue").over(w)
    return (trends.select("year", "month", "total_revenue", prev.alias("prev_month_revenue"))
            .withColumn("growth_percent", percent_change(F.col("total_revenue"), F.col("prev_month_revenue"))))


def avg_order_size(trends: DataFrame) -> DataFrame:
    """The monthly trends' mean order value, order count and revenue."""
    return trends.select("year", "month", "avg_order_value", "order_count", "total_revenue")


# Store reports -----------------------------------------------------------

def _per_store(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Facts with a known store, reduced per store id before the join to the store attributes."""
    per_id = (summed_sales(fact).where(F.col("store_id") != UNKNOWN_STORE).groupBy("store_id").agg(
        F.sum("sales").alias("_n"),
        F.sum("revenue").alias("_rev"),
        F.sum("priced").alias("_n_price")))
    return per_id.join(stores, "store_id")


def top_5_stores(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Five stores with the largest revenue, with order count and average check."""
    s = _per_store(fact, stores)
    g = s.groupBy("store_name", "store_city", "store_country").agg(
        F.sum("_n").cast("long").alias("total_orders"),
        money_sum(F.sum("_rev")).alias("total_revenue"),
        exact_mean_cents(F.sum("_rev"), F.sum("_n_price")).alias("avg_check"))
    return top_k(g, listing("rpt_top_5_stores"), 5)


def sales_by_location(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Per store (country, city): stores with sales, revenue and average check."""
    s = _per_store(fact, stores)
    return s.groupBy("store_country", "store_city").agg(
        F.count_distinct("store_id").alias("store_count"),
        money_sum(F.sum("_rev")).alias("total_revenue"),
        exact_mean_cents(F.sum("_rev"), F.sum("_n_price")).alias("avg_check"))


def store_avg_check(fact: DataFrame, stores: DataFrame) -> DataFrame:
    """Every store with sales: average check, order count and revenue."""
    s = _per_store(fact, stores)
    return s.groupBy("store_name", "store_city", "store_country").agg(
        exact_mean_cents(F.sum("_rev"), F.sum("_n_price")).alias("avg_check"),
        F.sum("_n").cast("long").alias("total_orders"),
        money_sum(F.sum("_rev")).alias("total_revenue"))


# The report set, in build order: name -> (function, inputs).
REPORTS = {
    "rpt_top_10_products": (top_10_products, ("fact", "products")),
    "rpt_revenue_by_category": (revenue_by_category, ("fact", "products")),
    "rpt_product_ratings": (product_ratings, ("products", "fact")),
    "rpt_top_10_customers": (top_10_customers, ("fact", "customers")),
    "rpt_customers_by_country": (customers_by_country, ("fact", "customers")),
    "rpt_customer_avg_check": (customer_avg_check, ("fact", "customers")),
    "rpt_sales_trends": (sales_trends, ("fact",)),
    "rpt_period_comparison": (period_comparison, ("trends",)),
    "rpt_avg_order_size": (avg_order_size, ("trends",)),
    "rpt_top_5_stores": (top_5_stores, ("fact", "stores")),
    "rpt_sales_by_location": (sales_by_location, ("fact", "stores")),
    "rpt_store_avg_check": (store_avg_check, ("fact", "stores")),
    "rpt_top_5_suppliers": (top_5_suppliers, ("fact", "products")),
    "rpt_supplier_avg_price": (supplier_avg_price, ("products",)),
    "rpt_sales_by_supplier_country": (sales_by_supplier_country, ("fact", "products")),
    "rpt_top_bottom_rated": (top_bottom_rated, ("products",)),
    "rpt_rating_vs_sales": (rating_vs_sales, ("products", "fact")),
    "rpt_most_reviewed": (most_reviewed, ("products",)),
}


def save_report(name: str, star_table: Callable[[str], DataFrame], wh: Warehouse) -> DataFrame:
    """Build one report from the star, replace its table and return the saved rows in their listing order.

    The period comparison and the average order size read the saved sales
    trends. The top/bottom rated table is created empty, then filled by two
    appends.
    """
    build, needs = REPORTS[name]
    inputs = [wh.read("rpt_sales_trends") if n == "trends" else star_table(n) for n in needs]
    if name == "rpt_top_bottom_rated":
        wh.create_empty_like(build(*inputs), name)
        wh.append_rows(top_rated(*inputs), name)
        wh.append_rows(bottom_rated(*inputs), name)
    else:
        wh.replace_table(build(*inputs), name)
    return wh.read(name).orderBy(*listing(name))
