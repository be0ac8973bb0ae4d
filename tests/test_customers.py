"""Sales joined to their customer as of the day of the sale."""

from __future__ import annotations

import collections

from salesmart.plans.customers import CUSTOMER_ATTRIBUTES, customer_history, sales_as_of
from salesmart.sources.staging import read_staging, sales


def test_each_sale_meets_the_period_of_its_date(spark, sf001):
    sources = read_staging(spark, sf001)
    periods = collections.defaultdict(list)
    for p in customer_history(sources).collect():
        periods[p.customer_id, p.source].append(p)
    expected = collections.Counter()
    for s in sales(sources).where("sale_customer_id IS NOT NULL").collect():
        customer = str(s.sale_customer_id), s.source
        held = [p for p in periods[customer] if s.sale_date and p.valid_from <= s.sale_date and (p.valid_to is None or s.sale_date <= p.valid_to)]
        assert len(held) == (s.sale_date is not None)
        product = None if s.sale_product_id is None else str(s.sale_product_id)
        as_of = (held[0].valid_from, *(held[0][c] for c in CUSTOMER_ATTRIBUTES)) if held else (None,) * 10
        expected[(*customer, product, s.sale_date, s.sale_quantity, s.sale_total_price, *as_of)] += 1
    assert collections.Counter(map(tuple, sales_as_of(sources).collect())) == expected
