-- uses: star
WITH j AS (
    SELECT p.product_id,
           CAST(round(CAST(p.product_rating AS DECIMAL(3,1)), 0) AS INTEGER) AS rating_score,
           COALESCE(f.sale_quantity, 0) AS q
    FROM dim_products p LEFT JOIN fact_sales f ON f.product_id = p.product_id AND f.product_source = p.source
    WHERE p.product_rating IS NOT NULL
)
SELECT rating_score, COUNT(DISTINCT product_id) AS product_count, CAST(SUM(q) AS DOUBLE) / COUNT(*) AS avg_quantity_sold,
       CAST(SUM(q) AS BIGINT) AS total_quantity_sold
FROM j GROUP BY rating_score
