-- uses: star
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_id, source ORDER BY
        product_name ASC NULLS LAST, product_category ASC NULLS LAST, product_price ASC NULLS LAST,
        product_rating ASC NULLS LAST, product_reviews ASC NULLS LAST, supplier_name ASC NULLS LAST,
        supplier_country ASC NULLS LAST) AS rn
    FROM dim_products
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
