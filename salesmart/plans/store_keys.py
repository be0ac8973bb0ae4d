"""Store keys that stay: a store keeps the key it was first given.

The store dimension numbers its rows anew each time, so a new store shifts the ids
of others. This table only ever grows: stores not met before continue the numbering.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators.keys import dense_ids
from salesmart.plans.star import STORE_COLUMNS
from salesmart.sources.tables import Warehouse

TABLE = "store_keys"
STORE = STORE_COLUMNS[1:]
SCHEMA = T.StructType([T.StructField("store_key", T.LongType()), *(T.StructField(c, T.StringType()) for c in STORE),
                       T.StructField("first_load", T.IntegerType())])


def start(wh: Warehouse) -> None:
    """Begin without keys."""
    wh.replace_table(wh.spark.createDataFrame([], SCHEMA), TABLE)


def _same_store(a: DataFrame, b: DataFrame) -> F.Column:
    return reduce(lambda x, y: x & y, (a[c].eqNullSafe(b[c]) for c in STORE))


def number_new_stores(stores: DataFrame, wh: Warehouse) -> None:
    """Give keys to distinct stores that have none, in the order of name, city and country (NULLs last)."""
    known = wh.read(TABLE)
    last = known.agg(F.coalesce(F.max("store_key"), F.lit(0)).alias("key"), F.coalesce(F.max("first_load"), F.lit(0)).alias("load")).first()
    new = stores.select(*STORE).join(known.select(*STORE), _same_store(stores, known), "left_anti")
    numbered = dense_ids(new, [F.col(c).asc_nulls_last() for c in STORE], "_n")
    wh.append_rows(numbered.select(F.col("_n") + last["key"], *STORE, F.lit(last["load"] + 1)), TABLE)


def keys_with_state(stores: DataFrame, wh: Warehouse) -> DataFrame:
    """Every key with whether its store is among the current distinct ``stores``."""
    keys, present = wh.read(TABLE), stores.select(*STORE).withColumn("_present", F.lit(True))
    return keys.join(present, _same_store(keys, present), "left").select(
        "store_key", *(keys[c] for c in STORE), "first_load", F.col("_present").isNotNull().alias("current"))
