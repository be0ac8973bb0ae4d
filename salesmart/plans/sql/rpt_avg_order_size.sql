-- uses: star
WITH t AS (
    SELECT CAST(year(date_id) AS BIGINT) AS year, CAST(month(date_id) AS BIGINT) AS month, COUNT(*) AS order_count,
           CAST(SUM(sale_quantity) AS BIGINT) AS total_quantity, CAST(SUM(sale_total_price) AS DECIMAL(20,2)) AS total_revenue,
           CAST(sign(SUM(sale_total_price * 100)) * ((2 * abs(CAST(SUM(sale_total_price * 100) AS HUGEINT)) + COUNT(sale_total_price)) // (2 * NULLIF(COUNT(sale_total_price), 0))) / 100 AS DECIMAL(10,2)) AS avg_order_value
    FROM fact_sales GROUP BY 1, 2
)
SELECT year, month, avg_order_value, order_count, total_revenue FROM t ORDER BY year ASC NULLS LAST, month ASC NULLS LAST
