-- uses: star
WITH j AS (
    SELECT p.product_category, p.product_id, f.sale_quantity, f.sale_total_price
    FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id AND f.product_source = p.source
)
SELECT product_category,
       COUNT(DISTINCT product_id) AS product_count,
       CAST(SUM(sale_quantity) AS BIGINT) AS total_quantity_sold,
       CAST(SUM(sale_total_price) AS DECIMAL(20,2)) AS total_revenue,
       CAST(sign(SUM(sale_total_price * 100)) * ((2 * abs(CAST(SUM(sale_total_price * 100) AS HUGEINT)) + COUNT(sale_total_price)) // (2 * NULLIF(COUNT(sale_total_price), 0))) / 100 AS DECIMAL(10,2)) AS avg_revenue_per_sale
FROM j GROUP BY product_category
