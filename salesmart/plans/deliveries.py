"""Deliveries of export files applied to a loaded warehouse, without reloading earlier files.

``delivered_sales`` holds the typed records of every file version that was accepted,
one folder per delivery, and ``file_sales`` their sums per file and month.
``held_files`` has one row per accepted version, and ``refused_files`` the source-1
versions that break the strict rules. A file's newest accepted version is the one
that counts; the records of older ones are no longer read once they are replaced.

A delivery writes its records first, then the changes that they make to the summed
tables (``upkeep.py``), and lists its files last, under an id of its own. Until they
are listed nothing of it counts, so a run that fails half way can simply be repeated.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.plans import upkeep
from salesmart.plans.loading import bad_source1_files, lenient_value, strict_value
from salesmart.schema import FIELDS, STAGING_SCHEMA
from salesmart.sources.files import route
from salesmart.sources.tables import Warehouse

HELD, REFUSED, RECORDS, FILE_SUMS = "held_files", "refused_files", "delivered_sales", "file_sales"
_VERSION = [T.StructField("file_name", T.StringType()), T.StructField("source", T.IntegerType())]
_STAMP = [T.StructField("modified_at", T.TimestampType()), T.StructField("delivery", T.StringType())]
SCHEMAS = {
    HELD: T.StructType(_VERSION + _STAMP),
    REFUSED: T.StructType(_VERSION + _STAMP),
    RECORDS: T.StructType(_VERSION + list(STAGING_SCHEMA.fields) + [_STAMP[1]]),
    FILE_SUMS: T.StructType(_VERSION + [
        T.StructField("month", T.DateType()), T.StructField("orders", T.LongType()),
        T.StructField("revenue", T.DecimalType(20, 2)), _STAMP[1]]),
}


def start(wh: Warehouse) -> None:
    """Begin with no files loaded."""
    for table, schema in SCHEMAS.items():
        wh.replace_table(wh.spark.createDataFrame([], schema), table, ("delivery",) if table == RECORDS else ())
    upkeep.start(wh, staging(wh))


def _held(wh: Warehouse, before: str | None = None) -> DataFrame:
    """The version of each file that counts, or that counted before a delivery."""
    newest = F.max_by(F.struct("source", "modified_at", "delivery"), "modified_at").alias("v")
    listed = wh.read(HELD) if before is None else wh.read(HELD).where(F.col("delivery") != before)
    return listed.groupBy("file_name").agg(newest).select("file_name", "v.*")


def listed(wh: Warehouse) -> DataFrame:
    """The ids of the deliveries that count."""
    return wh.read(HELD).select("delivery").distinct()


def _by_source(rows: DataFrame) -> dict[int, DataFrame]:
    return {source: rows.where(F.col("source") == source).select(*FIELDS) for source in (1, 2)}


def apply_delivery(files: DataFrame, records: DataFrame, wh: Warehouse) -> str:
    """Add new files, replace files exported again later, and refuse bad source-1 files whole.

    A version as old as the held one or older changes nothing, so applying a
    delivery twice leaves the warehouse as it was. Only the delivery's own
    files and the versions that they replace are read. Returns the delivery's id.
    """
    delivery = uuid.uuid4().hex
    held = _held(wh).select("file_name", F.col("modified_at").alias("_held_at"), F.col("delivery").alias("_old"))
    newer = (files.select("file_name", route(F.col("file_name")).alias("source"),
                          F.col("modified_at").cast("timestamp").alias("modified_at"))
             .where(F.col("source").isNotNull())
             .join(held, "file_name", "left")
             .where(F.col("_held_at").isNull() | (F.col("modified_at") > F.col("_held_at"))).drop("_held_at"))
    bad = bad_source1_files(files, records).distinct().withColumn("_bad", F.lit(True))
    # One row per file; kept, so that records and lists agree on what was accepted.
    judged = (newer.join(bad, "file_name", "left").withColumn("delivery", F.lit(delivery))
              .select("file_name", "source", "modified_at", "delivery", "_old", F.col("_bad").isNotNull().alias("_bad"))
              .checkpoint())
    accepted = judged.where(~F.col("_bad")).drop("_bad", "_old")
    for source, value in ((1, strict_value), (2, lenient_value)):
        names = accepted.where(F.col("source") == source).select("file_name")
        typed = (records.where(route(F.col("file_name")) == source).join(names, "file_name", "left_semi")
                 .select("file_name", F.lit(source).alias("source"), *[value(f).alias(f) for f in FIELDS],
                         F.lit(delivery).alias("delivery")))
        wh.append_rows(typed, RECORDS)
    added = wh.read(RECORDS).where(F.col("delivery") == delivery)
    wh.append_rows(added.groupBy("file_name", "source", F.trunc("sale_date", "month").alias("month")).agg(
        F.count(F.lit(1)), F.sum("sale_total_price").cast("decimal(20,2)"), F.lit(delivery)), FILE_SUMS)
    replaced = judged.where(~F.col("_bad") & F.col("_old").isNotNull()).select("file_name", F.col("_old").alias("delivery"))
    # The ids of the deliveries concerned choose the folders that are read.
    folders = [row[0] for row in replaced.select("delivery").distinct().collect()]
    removed = wh.read(RECORDS).where(F.col("delivery").isin(folders)).join(replaced, ["file_name", "delivery"], "left_semi")
    upkeep.record_changes(wh, delivery, _by_source(added), _by_source(removed))
    known = wh.read(REFUSED).select("file_name", "modified_at")
    wh.append_rows(judged.where("_bad").drop("_bad", "_old").join(known, ["file_name", "modified_at"], "left_anti")
                   .select(*SCHEMAS[REFUSED].names), REFUSED)
    wh.append_rows(accepted, HELD)
    return delivery


def _held_records(wh: Warehouse) -> DataFrame:
    return wh.read(RECORDS).join(_held(wh).select("file_name", "delivery"), ["file_name", "delivery"], "left_semi")


def staging(wh: Warehouse) -> dict[int, DataFrame]:
    """The records of all held versions as the two staging tables."""
    return _by_source(_held_records(wh))


def held_versions(wh: Warehouse) -> DataFrame:
    """One row per file: the version held, its records and their revenue."""
    totals = wh.read(FILE_SUMS).groupBy("file_name", "delivery").agg(
        F.sum("orders").alias("rows"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    return _held(wh).join(totals, ["file_name", "delivery"], "left").select(
        "file_name", "source", "modified_at", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "revenue")


def restated_revenue(wh: Warehouse, delivery: str) -> DataFrame:
    """How a delivery changed each source's months: orders and revenue before and after.

    The difference is split into files that were not held before and files that the
    delivery replaced. Reads the sums per file and month only.
    """
    old = _held(wh, before=delivery).select("file_name", F.col("delivery").alias("_old"))
    versions = _held(wh).select("file_name", F.col("delivery").alias("_new")).join(old, "file_name", "left")
    sums = wh.read(FILE_SUMS).join(versions, "file_name")
    before, after = F.col("delivery").eqNullSafe(F.col("_old")), F.col("delivery") == F.col("_new")
    revenue = F.coalesce("revenue", F.lit(0))

    def total(value: F.Column, *which: F.Column) -> F.Column:
        return F.sum(reduce(lambda so_far, holds: F.when(holds, so_far).otherwise(0), which, value))

    replaced = F.col("_old") != F.col("_new")
    money = {"revenue_before": total(revenue, before), "revenue_after": total(revenue, after),
             "from_new_files": total(revenue, after, F.col("_old").isNull()),
             "from_replaced_files": total(revenue, after, replaced) - total(revenue, before, replaced)}
    return (sums.where(before | after).groupBy("source", "month")
            .agg(total(F.col("orders"), before).alias("orders_before"), total(F.col("orders"), after).alias("orders_after"),
                 *(value.cast("decimal(20,2)").alias(name) for name, value in money.items())))


def drop_replaced_versions(wh: Warehouse) -> None:
    """Keep only the records of held versions, and only the sums of all changes so far."""
    upkeep.compact(wh, listed(wh))
    wh.replace_table(_held_records(wh).select(*SCHEMAS[RECORDS].names), RECORDS, ("delivery",))
