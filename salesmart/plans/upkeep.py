"""Summed tables from which the reports are brought up to date after a delivery.

The reports need sums per product, customer or month, and how often each product,
customer or store row occurs. These tables hold such sums as signed changes: a
delivery adds those of its records, and subtracts those of file versions that it
replaces. Earlier records are not read again. Changes carry their delivery's id and
count once that delivery is listed, so a run that fails half way adds nothing.

Sums keep the store's name and city instead of its id, because a store met later in
another country changes how often the sales of that name and city count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans import reports, star
from salesmart.sources.tables import Warehouse

_STORE = ["store_name", "store_city"]
SALES_SUMS = {
    "product_sales": ["product_id", "product_source", *_STORE],
    "customer_sales": ["customer_id", "customer_source", *_STORE],
    "month_sales": ["date_id", *_STORE],
}
ROW_SUMS = {
    "product_rows": star.PRODUCT_COLUMNS,
    "customer_rows": ["customer_id", "source", "customer_full_name", "customer_country"],
    "store_rows": star.STORE_COLUMNS[1:],
}
KEYS = SALES_SUMS | ROW_SUMS
# The sums with the number of values behind them: a sum of none is NULL.
_MEASURES = {"sales": "long", "quantity": "long", "counted": "long", "revenue": "decimal(20,2)", "priced": "long"}
# The sums that serve as the facts of each report that needs facts; the others read those per product.
_FACTS = {name: "customer_sales" for name in ("rpt_top_10_customers", "rpt_customers_by_country", "rpt_customer_avg_check")} | {
    name: "month_sales" for name in ("rpt_sales_trends", "rpt_top_5_stores", "rpt_sales_by_location", "rpt_store_avg_check")}


def facts_of(report: str) -> str:
    """The table of sums that serves as the facts of a report."""
    return _FACTS.get(report, "product_sales")


def _measures(table: str) -> dict[str, str]:
    return _MEASURES if table in SALES_SUMS else {"rows": "long"}


def summed(sources: dict[int, DataFrame]) -> dict[str, DataFrame]:
    """The sums of some staging rows, by table."""
    sales = star.sales_with_stores(sources).withColumn("date_id", F.trunc("date_id", "month"))
    values = [F.count(F.lit(1)), F.sum("sale_quantity"), F.count("sale_quantity"), F.sum("sale_total_price"), F.count("sale_total_price")]
    rows = {"product_rows": star.dim_products(sources), "customer_rows": star.dim_customers(sources), "store_rows": star.store_rows(sources)}
    sums = {table: sales.groupBy(*keys).agg(*(F.coalesce(value, F.lit(0)).cast(kind).alias(name)
                                              for value, (name, kind) in zip(values, _MEASURES.items(), strict=True)))
            for table, keys in SALES_SUMS.items()}
    return sums | {table: rows[table].groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")) for table, keys in ROW_SUMS.items()}


def start(wh: Warehouse, nothing: dict[int, DataFrame]) -> None:
    """Begin with no sums; ``nothing`` are staging tables without rows."""
    for table, sums in summed(nothing).items():
        wh.replace_table(sums.withColumn("delivery", F.lit("")), table)


def record_changes(wh: Warehouse, delivery: str, added: dict[int, DataFrame], removed: dict[int, DataFrame]) -> None:
    """Note what a delivery adds and what its replaced file versions take away."""
    less = summed(removed)
    for table, more in summed(added).items():
        taken = less[table].withColumns({name: (-F.col(name)).cast(kind) for name, kind in _measures(table).items()})
        wh.append_rows(more.unionByName(taken).withColumn("delivery", F.lit(delivery)), table)


def current(wh: Warehouse, table: str, deliveries: DataFrame) -> DataFrame:
    """The sums over all changes of the listed deliveries (delivery); what adds up to no rows is gone."""
    changes = wh.read(table).join(deliveries, "delivery", "left_semi")
    sums = changes.groupBy(*KEYS[table]).agg(*(F.sum(name).cast(kind).alias(name) for name, kind in _measures(table).items()))
    return sums.where(F.col(next(iter(_measures(table)))) > 0)


def compact(wh: Warehouse, deliveries: DataFrame) -> None:
    """Replace the changes by their sums, under the id of one listed delivery."""
    one = deliveries.agg(F.min("delivery")).first()[0]
    for table in KEYS if one is not None else ():
        wh.replace_table(current(wh, table, deliveries).withColumn("delivery", F.lit(one)), table)


def rebuild_reports(wh: Warehouse, deliveries: DataFrame) -> None:
    """Bring the eighteen report tables up to date from the sums; equal to building them from all sales."""
    stores = star.number_stores(current(wh, "store_rows", deliveries)).checkpoint()

    def facts(table: str) -> DataFrame:
        sums = current(wh, table, deliveries)
        return star.look_up_store(sums.withColumns({
            "quantity": F.when(F.col("counted") > 0, F.col("quantity")), "revenue": F.when(F.col("priced") > 0, F.col("revenue"))}), stores)

    def needed(report: str, name: str) -> DataFrame:
        if name == "fact":
            return facts(facts_of(report))
        return stores if name == "stores" else current(wh, {"products": "product_rows", "customers": "customer_rows"}[name], deliveries)

    for name in reports.REPORTS:
        reports.save_report(name, lambda table, report=name: needed(report, table), wh)

