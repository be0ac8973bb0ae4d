"""Sales per product category, kept current while CSV exports land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.files import read_exports, route
from salesmart.streaming.exports import QUARANTINE_SCHEMA, typed_batch
from salesmart.streaming.landing import BATCH_COLUMN, landing_rows, read_batches, run_available

_FOUND = "path string, modificationTime timestamp, length long, content binary"
_TOTALS = ("product_category string, source int, sale_customer_id int, orders long, quantity long, "
           "revenue decimal(20,2)")


def load_new_files(spark: SparkSession, folder: str, out: str, checkpoint: str, files_per_batch: int = 500) -> None:
    """Load the CSV files below ``folder`` that no earlier run has loaded.

    The stream carries only the names of new files; each batch then reads its
    files whole, because fields are bound by each file's own header. Source-1
    files that break the strict rules are quarantined. A batch writes its totals
    per category and customer under its own id, so a repeated batch replaces itself.
    """
    def load(found: DataFrame, batch_id: int) -> None:
        names = [r.path for r in found.collect()]  # at most files_per_batch names
        if not names:
            return
        records, files = read_exports(spark, folder, with_files=True, only=names)
        rows = typed_batch(landing_rows(files, records), f"{out}/quarantine/{BATCH_COLUMN}={batch_id}")
        totals = rows.groupBy("product_category", "source", "sale_customer_id").agg(
            F.count(F.lit(1)).alias("orders"), F.sum("sale_quantity").alias("quantity"),
            F.sum("sale_total_price").cast("decimal(20,2)").alias("revenue"))
        totals.write.mode("overwrite").parquet(f"{out}/totals/{BATCH_COLUMN}={batch_id}")

    found = (spark.readStream.format("binaryFile").schema(_FOUND)
             .option("recursiveFileLookup", True).option("maxFilesPerTrigger", files_per_batch)
             .load(folder).where(route(F.col("path")).isNotNull()).select("path"))
    run_available(found.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint))


def current_sales(spark: SparkSession, out: str) -> DataFrame:
    """Orders, customers, quantity and revenue per category over all files loaded so far."""
    return read_batches(spark, f"{out}/totals", _TOTALS).groupBy("product_category").agg(
        F.sum("orders").alias("orders"), F.count_distinct("source", "sale_customer_id").alias("customers"),
        F.sum("quantity").alias("quantity"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))


def quarantined_files(spark: SparkSession, out: str) -> DataFrame:
    """Source-1 files that were rejected, with their modification times."""
    return read_batches(spark, f"{out}/quarantine", QUARANTINE_SCHEMA).drop(BATCH_COLUMN)
