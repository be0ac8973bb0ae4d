-- uses: star
WITH j AS (
    SELECT p.product_id, p.product_name, p.product_category, p.product_rating, p.product_reviews,
           f.sale_quantity, f.sale_total_price
    FROM dim_products p LEFT JOIN fact_sales f ON f.product_id = p.product_id AND f.product_source = p.source
)
SELECT product_id, product_name, product_category, CAST(product_rating AS DOUBLE) AS product_rating,
       CAST(product_reviews AS INTEGER) AS product_reviews,
       CAST(SUM(COALESCE(sale_quantity, 0)) AS BIGINT) AS total_sold,
       CAST(SUM(COALESCE(sale_total_price, 0)) AS DECIMAL(20,2)) AS total_revenue
FROM j GROUP BY product_id, product_name, product_category, product_rating, product_reviews
