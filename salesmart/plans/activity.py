"""Exact distinct customers over any range of months, from one saved bitmap summary.

Distinct counts do not add up, but the sets behind them do. Every month keeps its
customers as bitmaps; a range of months is their union, and counting its bits needs
no sales. A customer's place is their id and source, so the bitmaps are compact as
long as ids come from ranges that are mostly used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.plans.customers import NON_PERSON_IDS
from salesmart.sources.staging import sales


def monthly_customers(sources: dict[int, DataFrame]) -> DataFrame:
    """Per month and block of ids, a bitmap (month, block, customers) of those who bought something."""
    s = sales(sources, ["sale_customer_id", "sale_date"]).where(
        F.col("sale_date").isNotNull() & F.col("sale_customer_id").isNotNull() & ~F.col("sale_customer_id").isin(NON_PERSON_IDS))
    place = F.col("sale_customer_id").cast("long") * 2 + F.col("source") - 1
    # Repeats go before bitmaps are built, each of which takes 4 kB.
    return (s.select(F.trunc("sale_date", "month").alias("month"), place.alias("_place")).distinct()
            .groupBy("month", F.bitmap_bucket_number("_place").alias("block"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("customers")))


def distinct_customers(monthly: DataFrame, ranges: DataFrame) -> DataFrame:
    """Exact distinct customers of any ranges of months: ``ranges`` (name, first, last) with ``customers``.

    Ranges without sales have 0.
    """
    months = F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")
    unions = (ranges.select("*", months).join(monthly, "month")
              .groupBy("name", "first", "last", "block").agg(F.bitmap_or_agg("customers").alias("customers")))
    counts = unions.groupBy("name", "first", "last").agg(F.sum(F.bitmap_count("customers")).alias("customers"))
    return (ranges.join(counts, ["name", "first", "last"], "left")
            .select("name", "first", "last", F.coalesce("customers", F.lit(0)).cast("long").alias("customers")))


def _windows(month: Column) -> Column:
    """The ranges that end with a month, as (name, first)."""
    first = {"customers": month, "customers_3m": F.add_months(month, -2), "customers_12m": F.add_months(month, -11),
             "customers_ytd": F.trunc(month, "year")}
    return F.array(*(F.struct(F.lit(name).alias("name"), start.alias("first")) for name, start in first.items()))


def active_customers(monthly: DataFrame) -> DataFrame:
    """Per month from the first to the last with sales: customers of the month, of 3 and 12 months, and of the year so far."""
    span = monthly.agg(F.min("month").alias("low"), F.max("month").alias("high")).where("low IS NOT NULL")
    months = span.select(F.explode(F.sequence("low", "high", F.expr("INTERVAL 1 MONTH"))).alias("last"))
    ranges = months.select("last", F.inline(_windows(F.col("last")))).select("name", "first", "last")
    names = ["customers", "customers_3m", "customers_12m", "customers_ytd"]
    return (distinct_customers(monthly, ranges).groupBy(F.col("last").alias("month"))
            .agg(*(F.max(F.when(F.col("name") == name, F.col("customers"))).alias(name) for name in names)).orderBy("month"))
