WITH s AS (
    SELECT 1 AS source, * FROM src1_mock_data
    UNION ALL
    SELECT 2 AS source, * REPLACE (
        CASE WHEN sale_date = DATE '1970-01-01' THEN NULL ELSE sale_date END AS sale_date,
        CASE WHEN product_release_date = DATE '1970-01-01' THEN NULL ELSE product_release_date END AS product_release_date,
        CASE WHEN product_expiry_date = DATE '1970-01-01' THEN NULL ELSE product_expiry_date END AS product_expiry_date)
    FROM src2_mock_data
)
SELECT customer_pet_type, pet_category, COUNT(*) AS orders, CAST(SUM(sale_quantity) AS BIGINT) AS quantity,
       CAST(SUM(sale_total_price) AS DECIMAL(20,2)) AS revenue
FROM s GROUP BY 1, 2
