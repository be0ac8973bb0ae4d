"""Sales analytics, data-quality reports and file routing against the reference SQL."""

from __future__ import annotations

import os

import pytest

from salesmart import jobs
from salesmart.plans.sql import reference_sql
from tests.compare import assert_same_bag

ORDERED = {"rpt_top_sellers", "rpt_top_10_products_dedup"}


@pytest.mark.parametrize("name", ["rpt_customer_rfm", "duplicate_staging_rows", "price_consistency",
                                  "rpt_revenue_by_category", "fact_sales", "rpt_top_10_customers",
                                  "customer_id_conflicts_by_source_pair"])
def test_odd_tables(spark, data_root, name):
    """The small data set with NULLs, repeated rows and repeated keys."""
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row data set next to the scale folders")
    assert_same_bag(getattr(jobs, name)(spark, odd), reference_sql(name), odd)
