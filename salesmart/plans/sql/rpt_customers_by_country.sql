-- uses: star
WITH j AS (
    SELECT c.customer_id, c.customer_country, f.sale_total_price
    FROM fact_sales f JOIN dim_customers c ON f.customer_id = c.customer_id AND f.customer_source = c.source
)
SELECT customer_country, COUNT(DISTINCT customer_id) AS customer_count,
       CAST(SUM(sale_total_price) AS DECIMAL(20,2)) AS total_revenue, CAST(sign(SUM(sale_total_price * 100)) * ((2 * abs(CAST(SUM(sale_total_price * 100) AS HUGEINT)) + COUNT(sale_total_price)) // (2 * NULLIF(COUNT(sale_total_price), 0))) / 100 AS DECIMAL(10,2)) AS avg_check
FROM j GROUP BY customer_country
