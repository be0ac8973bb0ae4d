"""Streaming jobs over export files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.cleaning import clean_date, clean_float, clean_string
from salesmart.plans.loading import breaks_strict_rules, lacks_fields, lenient_value, strict_value
from salesmart.schema import FIELDS, STAGING_SCHEMA
from salesmart.sources.files import route
from salesmart.streaming.landing import BATCH_COLUMN, batch_writer, read_batches, read_landing, run_available

INGESTED_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("source", T.IntegerType())]
                               + list(STAGING_SCHEMA.fields))
QUARANTINE_SCHEMA = T.StructType([T.StructField("file_name", T.StringType()),
                                  T.StructField("modified_at", T.TimestampType())])


def typed_batch(batch: DataFrame, quarantine: str) -> DataFrame:
    """Typed rows of one batch's routed files, without the source-1 files quarantined whole.

    A source-1 file is quarantined when its header lacks a field or any of its
    values breaks the strict rules; all of a file's records are in one batch,
    so the check sees the whole file. The list of these files replaces the folder
    ``quarantine`` first, so that the rules are checked once.
    """
    routed = batch.withColumn("source", route(F.col("file_name"))).where(F.col("source").isNotNull())
    s1 = routed.where(F.col("source") == 1)
    (s1.where((F.col("is_record") & breaks_strict_rules()) | lacks_fields())
     .select("file_name", "modified_at").distinct().write.mode("overwrite").parquet(quarantine))
    bad = batch.sparkSession.read.schema(QUARANTINE_SCHEMA).parquet(quarantine).select("file_name")
    good1 = s1.join(F.broadcast(bad), "file_name", "left_anti").where(F.col("is_record"))
    rows1 = good1.select("file_name", "source", *[strict_value(f).alias(f) for f in FIELDS])
    rows2 = (routed.where((F.col("source") == 2) & F.col("is_record"))
             .select("file_name", "source", *[lenient_value(f).alias(f) for f in FIELDS]))
    return rows1.unionByName(rows2)


def ingest_exports(spark: SparkSession, landing: str, out: str, quarantine: str, checkpoint: str,
                   files_per_batch: int = 256) -> tuple[DataFrame, DataFrame]:
    """Load every landed export file into staging rows exactly once; bad source-1 files are quarantined.

    Files are judged one by one, so a batch may bring several landed files.
    Returns all rows loaded so far (file name, source and the 50 typed
    columns) and the quarantine list.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = typed_batch(batch, f"{quarantine.rstrip('/')}/{BATCH_COLUMN}={batch_id}")
        rows.write.mode("overwrite").parquet(f"{out.rstrip('/')}/{BATCH_COLUMN}={batch_id}")

    run_available(read_landing(spark, landing, files_per_batch).writeStream
                  .foreachBatch(write).option("checkpointLocation", checkpoint))
    rows = read_batches(spark, out, INGESTED_SCHEMA).drop(BATCH_COLUMN)
    bad = read_batches(spark, quarantine, QUARANTINE_SCHEMA).drop(BATCH_COLUMN)
    return rows, bad


RAW_RECORD = ["file_name"] + FIELDS
DEDUP_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_RECORD]
                            + [T.StructField("copies", T.LongType())])


def dedup_records(spark: SparkSession, landing: str, out: str, checkpoint: str,
                  files_per_batch: int = 256) -> DataFrame:
    """Distinct records of the landed files, each with its number of copies.

    Repeats are equal on the file name and all 50 fields (NULLs equal). Each
    batch counts its own copies; reading adds up those of a file that landed again,
    and only such files are shuffled once more.
    """
    def build(batch: DataFrame) -> DataFrame:
        return (batch.where(F.col("is_record")).groupBy(*RAW_RECORD)
                .agg(F.count(F.lit(1)).alias("copies")))

    run_available(read_landing(spark, landing, files_per_batch).writeStream
                  .foreachBatch(batch_writer(out, build)).option("checkpointLocation", checkpoint))
    counted = read_batches(spark, out, DEDUP_SCHEMA)
    again = F.broadcast(counted.groupBy("file_name").agg(F.min(BATCH_COLUMN).alias("_first"), F.max(BATCH_COLUMN).alias("_last"))
                        .where(F.col("_first") < F.col("_last")).select("file_name"))
    added = counted.join(again, "file_name", "left_semi").groupBy(*RAW_RECORD).agg(F.sum("copies").alias("copies"))
    return counted.join(again, "file_name", "left_anti").select(*added.columns).unionAll(added)


# A record is late when dated before the latest date of earlier files minus this many days.
LATE_AFTER_DAYS = 30
STORE_DAY_KEYS = ["store_name", "store_city", "store_country", "sale_date"]
STORE_DAY_SCHEMA = T.StructType([T.StructField("store_name", T.StringType()),
                                 T.StructField("store_city", T.StringType()),
                                 T.StructField("store_country", T.StringType()),
                                 T.StructField("sale_date", T.DateType()),
                                 T.StructField("orders", T.LongType()),
                                 T.StructField("revenue", T.DecimalType(20, 2))])


PROGRESS_SCHEMA = T.StructType([T.StructField("latest_date", T.DateType()),
                                T.StructField("records", T.LongType()),
                                T.StructField("late_records", T.LongType())])


def daily_store_revenue(spark: SparkSession, landing: str, out: str, checkpoint: str,
                        files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Orders and revenue per store and day from source-2 files, dropping records that arrive too late.

    A record is late when its date is more than 30 days before the latest
    date of all earlier arrivals: those of earlier batches, and those of its own
    batch whose files were modified before. Spark's own watermark drops late rows
    with the previous batch's watermark, so the rule is applied in each
    micro-batch: every batch records the latest date it saw, and the next ones
    start from the maximum of those records. A batch takes all landed files unless
    ``files_per_batch`` limits it; with a limit, files must have landed in the
    order of their modification times. Each batch writes its per-(store, day)
    deltas under its batch id. A replayed batch rewrites the same deltas, and the
    result is their sum. Returns the result and the per-batch progress (latest
    date, records, late records).
    """
    base = out.rstrip("/")
    cents = F.round(clean_float(F.col("sale_total_price")) * 100)
    money = F.when(F.isnan(cents) | (F.abs(cents) == F.lit(float("inf"))), F.lit(0)).otherwise(cents)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.where(F.col("is_record") & (route(F.col("file_name")) == 2))
                .select("modified_at", clean_string(F.col("store_name")).alias("store_name"),
                        clean_string(F.col("store_city")).alias("store_city"),
                        clean_string(F.col("store_country")).alias("store_country"),
                        clean_date(F.col("sale_date")).alias("sale_date"),
                        money.try_cast("decimal(20,0)").alias("_cents"))
                .where(F.col("sale_date").isNotNull())).persist()
        progress = read_batches(spark, f"{base}/progress", PROGRESS_SCHEMA)
        latest = progress.where(F.col(BATCH_COLUMN) < batch_id).agg(F.max("latest_date")).first()[0]
        # One row per arrival, so a single task can run over them in order.
        earlier = Window.orderBy("modified_at").rowsBetween(Window.unboundedPreceding, -1)
        arrivals = rows.groupBy("modified_at").agg(F.max("sale_date").alias("_newest")).select(
            "modified_at", F.greatest(F.max("_newest").over(earlier), F.lit(latest).cast("date")).alias("_latest"))
        late = F.col("sale_date") < F.date_sub("_latest", LATE_AFTER_DAYS)
        marked = rows.join(F.broadcast(arrivals), "modified_at").withColumn("_late", F.coalesce(late, F.lit(False)))
        (marked.where(~F.col("_late")).groupBy(*STORE_DAY_KEYS)
         .agg(F.count(F.lit(1)).alias("orders"), F.sum("_cents").alias("_cents"))
         .write.mode("overwrite").parquet(f"{base}/deltas/{BATCH_COLUMN}={batch_id}"))
        (marked.agg(F.max("sale_date").alias("latest_date"), F.count(F.lit(1)).alias("records"),
                    F.count(F.when(F.col("_late"), F.lit(1))).alias("late_records"))
         .write.mode("overwrite").parquet(f"{base}/progress/{BATCH_COLUMN}={batch_id}"))
        rows.unpersist()

    run_available(read_landing(spark, landing, files_per_batch).writeStream
                  .foreachBatch(process).option("checkpointLocation", checkpoint))
    delta_schema = T.StructType([f for f in STORE_DAY_SCHEMA.fields if f.name != "revenue"]
                                + [T.StructField("_cents", T.DecimalType(30, 0))])
    deltas = read_batches(spark, f"{base}/deltas", delta_schema)
    result = deltas.groupBy(*STORE_DAY_KEYS).agg(
        F.sum("orders").cast("long").alias("orders"),
        (F.sum("_cents") / 100).cast("decimal(20,2)").alias("revenue"))
    progress = read_batches(spark, f"{base}/progress", PROGRESS_SCHEMA)
    return result, progress
