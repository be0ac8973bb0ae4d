WITH s AS (
    SELECT 1 AS source, * FROM src1_mock_data
    UNION ALL
    SELECT 2 AS source, * REPLACE (
        CASE WHEN sale_date = DATE '1970-01-01' THEN NULL ELSE sale_date END AS sale_date,
        CASE WHEN product_release_date = DATE '1970-01-01' THEN NULL ELSE product_release_date END AS product_release_date,
        CASE WHEN product_expiry_date = DATE '1970-01-01' THEN NULL ELSE product_expiry_date END AS product_expiry_date)
    FROM src2_mock_data
), g AS (
    SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
           CAST(SUM(sale_total_price) AS DECIMAL(20,2)) AS revenue
    FROM s WHERE sale_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.year, a.month, a.revenue, CAST(SUM(COALESCE(b.revenue, 0)) AS DECIMAL(20,2)) AS rolling_3m
FROM g a JOIN g b ON (a.year * 12 + a.month) - (b.year * 12 + b.month) BETWEEN 0 AND 2
GROUP BY a.year, a.month, a.revenue
