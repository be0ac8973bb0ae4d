-- uses: star
WITH pd AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id, source ORDER BY
            product_name ASC NULLS LAST, product_category ASC NULLS LAST, product_price ASC NULLS LAST,
            product_rating ASC NULLS LAST, product_reviews ASC NULLS LAST, supplier_name ASC NULLS LAST,
            supplier_country ASC NULLS LAST) AS rn FROM dim_products) WHERE rn = 1
), g AS (
    SELECT p.product_id, p.product_name, p.product_category,
           CAST(SUM(f.sale_quantity) AS BIGINT) AS total_quantity_sold,
           CAST(SUM(f.sale_total_price) AS DECIMAL(20,2)) AS total_revenue,
           CAST(SUM(CAST(p.product_rating AS DECIMAL(3,1))) AS DOUBLE) / COUNT(p.product_rating) AS avg_rating
    FROM fact_sales f JOIN pd p ON f.product_id = p.product_id AND f.product_source = p.source
    GROUP BY p.product_id, p.product_name, p.product_category
)
SELECT * FROM g ORDER BY total_quantity_sold DESC NULLS LAST, product_id ASC NULLS LAST, product_name ASC NULLS LAST,
         product_category ASC NULLS LAST LIMIT 10
