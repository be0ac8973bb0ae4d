WITH s AS (
    SELECT 1 AS source, * FROM src1_mock_data
    UNION ALL
    SELECT 2 AS source, * REPLACE (
        CASE WHEN sale_date = DATE '1970-01-01' THEN NULL ELSE sale_date END AS sale_date,
        CASE WHEN product_release_date = DATE '1970-01-01' THEN NULL ELSE product_release_date END AS product_release_date,
        CASE WHEN product_expiry_date = DATE '1970-01-01' THEN NULL ELSE product_expiry_date END AS product_expiry_date)
    FROM src2_mock_data
)
SELECT sale_product_id AS product_id, source, COUNT(*) AS sales,
       COUNT(*) FILTER (WHERE product_expiry_date IS NOT NULL AND sale_date > product_expiry_date) AS expired_sales,
       COUNT(*) FILTER (WHERE product_release_date IS NOT NULL AND sale_date < product_release_date) AS early_sales
FROM s WHERE sale_product_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY 1, 2
HAVING expired_sales + early_sales > 0
