"""Saved tables: a replaced table switches only once its new version is written."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from salesmart.functions.money import exact_mean_cents
from salesmart.session import work_dir
from salesmart.sources.tables import Warehouse


@pytest.fixture
def warehouse(spark):
    location = work_dir(spark, "test-tables")
    return Warehouse(spark, location, database="tables_" + location.rsplit("-", 1)[-1]).ensure()


def _values(df):
    return sorted(r[0] for r in df.collect())


def test_failed_write_leaves_the_old_table(spark, warehouse):
    warehouse.replace_table(spark.range(3), "t")
    with pytest.raises(PySparkException):
        warehouse.replace_table(spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("x"))).otherwise(F.col("id")).alias("id")), "t")
    assert _values(warehouse.read("t")) == [0, 1, 2]


def test_earlier_frames_and_own_rows(spark, warehouse):
    before = warehouse.replace_table(spark.range(3), "t")
    after = warehouse.replace_table(before.select((F.col("id") + 10).alias("id")), "t")
    assert (_values(before), _values(after), _values(warehouse.read("t"))) == ([0, 1, 2], [10, 11, 12], [10, 11, 12])
    warehouse.append_rows(spark.range(1), "t")
    assert _values(warehouse.read("t")) == [0, 10, 11, 12]
    assert warehouse.replace_table(spark.range(1).select(F.lit("a").alias("name")), "t").columns == ["name"]


def test_partitioned_table_twice(spark, warehouse):
    for n in (4, 6):
        rows = spark.range(n).select((F.col("id") % 2).alias("part"), F.col("id").alias("value"))
        back = warehouse.replace_table(rows, "p", partition_by=("part",))
        assert sorted(map(tuple, back.select("part", "value").collect())) == sorted((i % 2, i) for i in range(n))


def test_means_round_once(spark):
    cases = [("40200.99", 40_001, "1.00"), ("-0.01", 2, "-0.01"), ("0.03", 2, "0.02"), ("1.00", 3, "0.33"), ("100.00", 20_001, "0.00"), ("5.00", 0, None)]
    df = spark.createDataFrame(cases, "total string, n long, want string")
    got = df.select(exact_mean_cents(F.col("total").cast("decimal(38,2)"), F.col("n")).cast("string"), "want").collect()
    assert [r[0] for r in got] == [r[1] for r in got]
