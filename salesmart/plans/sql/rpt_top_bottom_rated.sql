-- uses: star
WITH r AS (
    SELECT product_id, product_name, product_category, CAST(product_rating AS DOUBLE) AS product_rating,
           CAST(product_reviews AS INTEGER) AS product_reviews
    FROM dim_products WHERE product_rating IS NOT NULL
), top AS (
    SELECT *, 'Top 5 Highest Rated' AS rating_category FROM r
    ORDER BY product_rating DESC, product_id ASC NULLS LAST, product_name ASC NULLS LAST,
             product_category ASC NULLS LAST, product_reviews ASC NULLS LAST LIMIT 5
), bottom AS (
    SELECT *, 'Bottom 5 Lowest Rated' AS rating_category FROM r
    ORDER BY product_rating ASC, product_id ASC NULLS LAST, product_name ASC NULLS LAST,
             product_category ASC NULLS LAST, product_reviews ASC NULLS LAST LIMIT 5
)
SELECT * FROM top UNION ALL SELECT * FROM bottom
