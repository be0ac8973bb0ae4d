-- uses: star
WITH p AS (SELECT * FROM dim_products WHERE supplier_name IS NOT NULL AND supplier_name <> '')
SELECT supplier_name, supplier_country, COUNT(DISTINCT product_id) AS product_count,
       CAST(SUM(CAST(product_price AS DECIMAL(10,2))) AS DOUBLE) / COUNT(product_price) AS avg_product_price
FROM p GROUP BY supplier_name, supplier_country
