"""Dense surrogate keys 1..N in a stated order, without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into
one task. Instead the rows are range-partitioned on the order, sorted within
each partition, and numbered by position; each partition's offset is the
running total of the sizes of the partitions before it. The offsets table has
one row per partition, so broadcasting it is bounded by the partition count,
not by the data.

The sorted, position-tagged rows are checkpointed to the shared checkpoint
folder before they are counted and numbered, so both uses read one
materialisation: the plan is not run twice, and a lost executor cannot make
the two uses see different partitionings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "_dense_part"
_LOCAL = "_dense_local"
_OFFSET = "_dense_offset"
# monotonically_increasing_id() keeps the partition id in the bits above this one.
_PARTITION_SHIFT = 33


def dense_ids(df: DataFrame, order: list[Column], name: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1..N without gaps, ascending in ``order``.

    Rows equal on every ordering expression get consecutive ids in any order.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = (ranged
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_LOCAL, F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), _PARTITION_SHIFT))
              .checkpoint(eager=True))
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    out = tagged.join(F.broadcast(offsets), _PART)
    return out.withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL) + 1).cast("long")).drop(_PART, _LOCAL, _OFFSET)
