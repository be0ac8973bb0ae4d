-- uses: star
WITH j AS (
    SELECT p.product_id, p.product_name, p.product_category, CAST(p.product_rating AS DECIMAL(3,1)) AS rating,
           f.sale_quantity, f.sale_total_price
    FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id AND f.product_source = p.source
), g AS (
    SELECT product_id, product_name, product_category,
           CAST(SUM(sale_quantity) AS BIGINT) AS total_quantity_sold,
           CAST(SUM(sale_total_price) AS DECIMAL(20,2)) AS total_revenue,
           CAST(SUM(rating) AS DOUBLE) / COUNT(rating) AS avg_rating
    FROM j GROUP BY product_id, product_name, product_category
)
SELECT * FROM g ORDER BY total_quantity_sold DESC NULLS LAST, product_id ASC NULLS LAST, product_name ASC NULLS LAST,
         product_category ASC NULLS LAST, total_revenue ASC NULLS LAST, avg_rating ASC NULLS LAST LIMIT 10
