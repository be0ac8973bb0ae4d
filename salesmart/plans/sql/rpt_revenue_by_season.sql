WITH s AS (
    SELECT 1 AS source, * FROM src1_mock_data
    UNION ALL
    SELECT 2 AS source, * REPLACE (
        CASE WHEN sale_date = DATE '1970-01-01' THEN NULL ELSE sale_date END AS sale_date,
        CASE WHEN product_release_date = DATE '1970-01-01' THEN NULL ELSE product_release_date END AS product_release_date,
        CASE WHEN product_expiry_date = DATE '1970-01-01' THEN NULL ELSE product_expiry_date END AS product_expiry_date)
    FROM src2_mock_data
)
SELECT CAST(year(sale_date) AS INTEGER) AS year,
       CASE WHEN month(sale_date) IN (12, 1, 2) THEN 'Winter' WHEN month(sale_date) IN (3, 4, 5) THEN 'Spring'
            WHEN month(sale_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
       COUNT(*) AS orders, CAST(SUM(sale_total_price) AS DECIMAL(20,2)) AS revenue, CAST(sign(SUM(sale_total_price * 100)) * ((2 * abs(CAST(SUM(sale_total_price * 100) AS HUGEINT)) + COUNT(sale_total_price)) // (2 * NULLIF(COUNT(sale_total_price), 0))) / 100 AS DECIMAL(10,2)) AS avg_check
FROM s WHERE sale_date IS NOT NULL GROUP BY 1, 2
