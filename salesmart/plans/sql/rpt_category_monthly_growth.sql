WITH s AS (
    SELECT 1 AS source, * FROM src1_mock_data
    UNION ALL
    SELECT 2 AS source, * REPLACE (
        CASE WHEN sale_date = DATE '1970-01-01' THEN NULL ELSE sale_date END AS sale_date,
        CASE WHEN product_release_date = DATE '1970-01-01' THEN NULL ELSE product_release_date END AS product_release_date,
        CASE WHEN product_expiry_date = DATE '1970-01-01' THEN NULL ELSE product_expiry_date END AS product_expiry_date)
    FROM src2_mock_data
), g AS (
    SELECT product_category, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
           CAST(SUM(sale_total_price) AS DECIMAL(20,2)) AS revenue
    FROM s WHERE sale_date IS NOT NULL GROUP BY 1, 2, 3
), p AS (
    SELECT g.*, prev.revenue AS prev_revenue FROM g LEFT JOIN g AS prev
      ON g.product_category IS NOT DISTINCT FROM prev.product_category
     AND g.year * 12 + g.month - 1 = prev.year * 12 + prev.month
)
SELECT product_category, year, month, revenue, prev_revenue, CASE WHEN prev_revenue IS NULL OR prev_revenue = 0 THEN NULL ELSE CAST(sign(revenue - prev_revenue) * sign(prev_revenue) * ((2 * abs(CAST((revenue - prev_revenue) * 1000000 AS HUGEINT)) + abs(CAST(prev_revenue * 100 AS HUGEINT))) // (2 * abs(CAST(prev_revenue * 100 AS HUGEINT)))) / 100 AS DECIMAL(20,2)) END AS growth_percent FROM p
