"""Estimates, sampling, identity resolution, forecast and segments checked by their laws or brute force."""

from __future__ import annotations

import collections
import math

import numpy as np
import pytest

from salesmart import jobs
from tests.compare import duck_rows

SALES = """SELECT 1 AS source, * FROM src1_mock_data UNION ALL
           SELECT 2 AS source, * REPLACE (CASE WHEN sale_date = DATE '1970-01-01' THEN NULL ELSE sale_date END AS sale_date)
           FROM src2_mock_data"""


def test_distinct_customers_within_five_percent(spark, sf01):
    _, exact = duck_rows(f"""WITH s AS ({SALES}) SELECT customer_country, COUNT(DISTINCT (sale_customer_id, source))
                            FROM s WHERE sale_customer_id IS NOT NULL GROUP BY 1""", sf01)
    got = {r[0]: r[1] for r in jobs.approx_distinct_customers_by_country(spark, sf01).collect()}
    assert set(got) == {r[0] for r in exact}
    for country, n in exact:
        assert abs(got[country] - n) <= 0.05 * n, (country, got[country], n)


def test_quantiles_rank_bound(spark, sf01):
    _, rows = duck_rows(f"""WITH s AS ({SALES}) SELECT product_category, sale_total_price FROM s
                           WHERE sale_total_price IS NOT NULL""", sf01)
    values = collections.defaultdict(list)
    for cat, v in rows:
        values[cat].append(v)
    out = jobs.approx_sale_price_quantiles(spark, sf01).collect()
    assert {r.product_category for r in out} == set(values)
    for r in out:
        vs = sorted(values[r.product_category])
        n = len(vs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1, (r.product_category, q, v)


def test_heavy_hitter_stores(spark, sf01):
    _, rows = duck_rows(f"""WITH s AS ({SALES}) SELECT store_name, store_city, store_country, COUNT(*) FROM s
                           GROUP BY ALL""", sf01)
    total = sum(r[3] for r in rows)
    counts = {tuple(r[:3]): r[3] for r in rows}
    got = {(r.store_name, r.store_city, r.store_country): r.est_count for r in jobs.approx_top_stores(spark, sf01).collect()}
    for key, c in counts.items():
        if c > total / 100:
            assert key in got
        if c < total / 200:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= total / 1000


def test_sample_laws(spark, sf01):
    first = jobs.sample_sales_by_country(spark, sf01).collect()
    again = jobs.sample_sales_by_country(spark, sf01).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, again), key=repr)
    _, rows = duck_rows("SELECT 1 AS source, * FROM src1_mock_data UNION ALL SELECT 2, * FROM src2_mock_data", sf01)
    population = collections.Counter(rows)
    kept = collections.Counter(tuple(r) for r in first)
    assert all(kept[r] <= population[r] for r in kept)
    per_country = collections.Counter(r[6] for r in rows)
    kept_country = collections.Counter(r.customer_country for r in first)
    for country, n in per_country.items():
        assert abs(kept_country[country] - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = {}
    for node, email in pairs:
        find(node)
        if email:
            if email in by_email:
                a, b = find(node), find(by_email[email])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                by_email[email] = node
    groups = collections.defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    return {n: (min(members), len(members)) for members in groups.values() for n in members}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_identity_resolution_matches_union_find(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    _, rows = duck_rows("""SELECT source, sale_customer_id, customer_email FROM (
                               SELECT 1 AS source, * FROM src1_mock_data UNION ALL SELECT 2, * FROM src2_mock_data)
                           WHERE sale_customer_id IS NOT NULL AND sale_customer_id NOT IN (0, 1)""", folder)
    pairs = [((s, i), (e or "").strip().lower()) for s, i, e in rows]
    expected = _components(pairs)
    got = {(r.source, r.customer_id): (r.person_id, r.members)
           for r in jobs.customer_identity_resolution(spark, folder).collect()}
    assert set(got) == set(expected)
    for node, (root, size) in expected.items():
        assert got[node] == (f"{root[0]}:{root[1]}", size)


def test_forecast_matches_least_squares(spark, sf01):
    _, rows = duck_rows(f"""WITH s AS ({SALES}) SELECT (year(sale_date) - 2019) * 12 + month(sale_date) - 1 AS t,
                           CAST(SUM(sale_total_price) AS DOUBLE) FROM s
                           WHERE sale_date IS NOT NULL AND sale_total_price IS NOT NULL GROUP BY 1""", sf01)
    t = np.array([r[0] for r in rows], dtype=float)
    y = np.array([r[1] for r in rows], dtype=float)
    b, a = np.polyfit(t, y, 1)
    out = jobs.revenue_trend_forecast(spark, sf01).collect()
    assert len(out) == 6
    last = int(t.max())
    for k, r in enumerate(out, start=1):
        m = last + k + 2019 * 12
        assert (r.year, r.month) == (m // 12, m % 12 + 1)
        assert math.isclose(r.forecast, a + b * (last + k), rel_tol=1e-6)
        assert math.isclose(r.slope, b, rel_tol=1e-6)


def test_segments_cover_every_customer_once(spark, sf01):
    seg = jobs.customer_segments_kmeans(spark, sf01)
    rfm = jobs.rpt_customer_rfm(spark, sf01).where("recency_days IS NOT NULL")
    assert seg.count() == rfm.count() == seg.select("customer_id", "source").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(4))


def test_sample_does_not_depend_on_input_splits(spark, sf01):
    found = []
    for size in ("128m", "100k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            found.append(sorted(map(str, jobs.sample_sales_by_country(spark, sf01).collect())))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1] and found[0]
