"""The two staging tables and their union.

Source 1 is the strictly typed store (NULL means missing); source 2 is the
leniently typed store, which writes defaults instead of NULL (0, '' and
1970-01-01 for an unknown date).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.schema import DATE_FIELDS, FIELDS, STAGING_SCHEMA
from salesmart.session import table_path

SOURCE_TABLES = {1: "src1_mock_data", 2: "src2_mock_data"}
UNKNOWN_DATE = "1970-01-01"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_staging(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    """Both staging tables, keyed by source tag, with the declared column types."""
    out = {}
    for tag, name in SOURCE_TABLES.items():
        df = read_table(spark, data_dir, name)
        out[tag] = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGING_SCHEMA.fields])
    return out


def tagged_union(sources: dict[int, DataFrame], columns: list[str] | None = None) -> DataFrame:
    """Every staging row with its source tag first; repeated rows stay (UNION ALL).

    Passing ``columns`` prunes each branch before the union, so the scan reads
    only those columns.
    """
    cols = columns or FIELDS
    parts = [df.select(F.lit(tag).cast("int").alias("source"), *cols) for tag, df in sorted(sources.items())]
    return reduce(lambda a, b: a.unionByName(b), parts)


def sales(sources: dict[int, DataFrame], columns: list[str] | None = None) -> DataFrame:
    """Staging rows as sales: the union, with source 2's placeholder date read as unknown."""
    u = tagged_union(sources, columns)
    for d in DATE_FIELDS:
        if d in u.columns:
            u = u.withColumn(d, F.when((F.col("source") == 2) & (F.col(d) == F.lit(UNKNOWN_DATE).cast("date")),
                                       F.lit(None).cast("date")).otherwise(F.col(d)))
    return u
