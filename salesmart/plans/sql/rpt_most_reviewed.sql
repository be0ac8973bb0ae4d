-- uses: star
WITH r AS (
    SELECT product_id, product_name, product_category, CAST(product_rating AS DOUBLE) AS product_rating,
           CAST(product_reviews AS INTEGER) AS product_reviews
    FROM dim_products
)
SELECT * FROM r ORDER BY product_reviews DESC NULLS LAST, product_id ASC NULLS LAST, product_name ASC NULLS LAST,
         product_category ASC NULLS LAST, product_rating ASC NULLS LAST LIMIT 20
