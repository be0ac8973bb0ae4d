-- uses: star
WITH j AS (
    SELECT s.store_id, s.store_name, s.store_city, s.store_country, f.sale_total_price
    FROM fact_sales f JOIN dim_stores s ON f.store_id = s.store_id WHERE f.store_id <> -1
)
SELECT store_country, store_city, COUNT(DISTINCT store_id) AS store_count,
       CAST(SUM(sale_total_price) AS DECIMAL(20,2)) AS total_revenue, CAST(sign(SUM(sale_total_price * 100)) * ((2 * abs(CAST(SUM(sale_total_price * 100) AS HUGEINT)) + COUNT(sale_total_price)) // (2 * NULLIF(COUNT(sale_total_price), 0))) / 100 AS DECIMAL(10,2)) AS avg_check
FROM j GROUP BY store_country, store_city
