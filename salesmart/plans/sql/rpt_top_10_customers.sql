-- uses: star
WITH j AS (
    SELECT c.customer_id, c.customer_full_name AS customer_name, c.customer_country, f.sale_total_price
    FROM fact_sales f JOIN dim_customers c ON f.customer_id = c.customer_id AND f.customer_source = c.source
), g AS (
    SELECT customer_id, customer_name, customer_country,
           CAST(SUM(sale_total_price) AS DECIMAL(20,2)) AS total_spent, COUNT(*) AS total_orders,
           CAST(sign(SUM(sale_total_price * 100)) * ((2 * abs(CAST(SUM(sale_total_price * 100) AS HUGEINT)) + COUNT(sale_total_price)) // (2 * NULLIF(COUNT(sale_total_price), 0))) / 100 AS DECIMAL(10,2)) AS avg_check
    FROM j GROUP BY customer_id, customer_name, customer_country
)
SELECT * FROM g ORDER BY total_spent DESC NULLS LAST, customer_id ASC NULLS LAST, customer_name ASC NULLS LAST,
         customer_country ASC NULLS LAST, total_orders ASC NULLS LAST, avg_check ASC NULLS LAST LIMIT 10
