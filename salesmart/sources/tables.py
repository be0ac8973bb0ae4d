"""Warehouse tables in the Spark catalog.

Every output is rebuilt in full on each run, so a rerun never adds duplicates.
Tables live in one database whose location is a shared folder, and are stored as
Parquet. A replaced table is written to a new folder, and the catalog points to it
only once the write has succeeded. So a run that fails leaves the old table, a
table can be replaced by a result computed from itself, and frames read before keep
working. Older versions stay in the folder ``versions`` of the database until
someone removes those that no table names as its location any more.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Warehouse:
    """A database of Parquet tables at a shared location.

    The location counts only when the database is created; a database that the
    catalog knows keeps its own.
    """

    def __init__(self, spark: SparkSession, location: str, database: str = "salesmart_dwh"):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database

    def ensure(self) -> "Warehouse":
        """Create the database if it is absent."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")
        return self

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def ensure_table(self, table: str, schema: T.StructType) -> None:
        """Create a table with a declared schema if it is absent."""
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({cols}) USING parquet")

    def replace_table(self, df: DataFrame, table: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as a new version and point the table to it; returns the saved table."""
        root = self.spark.catalog.getDatabase(self.database).locationUri.rstrip("/")
        path = f"{root}/versions/{table}-{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(*partition_by).parquet(path)
        schema = T.StructType([f for f in df.schema.fields if f.name not in partition_by]
                              + [df.schema[name] for name in partition_by])
        known = self.spark.catalog.tableExists(self.name(table))
        if known and not partition_by and self._types(self.read(table).schema) == self._types(schema):
            self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{path}'")
        else:
            # Another schema needs another catalog entry; the files of the old one stay.
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
            self.spark.catalog.createTable(self.name(table), path, "parquet", schema)
        return self.read(table)

    @staticmethod
    def _types(schema: T.StructType) -> list[tuple[str, str]]:
        return [(f.name, f.dataType.simpleString()) for f in schema.fields]

    def create_empty_like(self, df: DataFrame, table: str) -> None:
        """(Re)create a table with the schema of ``df`` and no rows."""
        self.replace_table(df.limit(0), table)

    def append_rows(self, df: DataFrame, table: str) -> None:
        """Append rows by position to an existing table."""
        df.write.insertInto(self.name(table), overwrite=False)

    def truncate_reload(self, df: DataFrame, table: str, schema: T.StructType) -> DataFrame:
        """Replace all rows of a table declared with ``schema`` by those of ``df``, bound by position."""
        typed = df.toDF(*schema.names).select(*(F.col(f.name).cast(f.dataType) for f in schema.fields))
        return self.replace_table(typed, table)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def row_count(self, table: str) -> int:
        return self.read(table).count()
