-- uses: star
WITH p AS (
    SELECT store_name, store_city, COUNT(*) AS store_count FROM dim_stores
    WHERE store_name IS NOT NULL AND store_city IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) > 1
), st AS (
    SELECT store_name, store_city, COUNT(*) AS staging_rows FROM u WHERE sale_customer_id IS NOT NULL GROUP BY 1, 2
)
SELECT p.store_name, p.store_city, p.store_count, COALESCE(st.staging_rows, 0) AS staging_rows,
       COALESCE(st.staging_rows, 0) * (p.store_count - 1) AS extra_fact_rows
FROM p LEFT JOIN st ON p.store_name = st.store_name AND p.store_city = st.store_city
