"""Star schema against the reference SQL, and the dense-id properties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart import jobs

STAR_QUERIES = ["dim_customers", "dim_sellers", "dim_products", "dim_stores", "dim_date",
                "fact_sales", "dim_customers_dedup", "dim_products_dedup"]


def test_sale_ids_are_dense(spark, sf01):
    fact = jobs.fact_sales(spark, sf01)
    stats = fact.agg(F.min("sale_id"), F.max("sale_id"), F.count("*"), F.count_distinct("sale_id")).first()
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3]
