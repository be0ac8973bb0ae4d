WITH s AS (
    SELECT 1 AS source, * FROM src1_mock_data
    UNION ALL
    SELECT 2 AS source, * REPLACE (
        CASE WHEN sale_date = DATE '1970-01-01' THEN NULL ELSE sale_date END AS sale_date,
        CASE WHEN product_release_date = DATE '1970-01-01' THEN NULL ELSE product_release_date END AS product_release_date,
        CASE WHEN product_expiry_date = DATE '1970-01-01' THEN NULL ELSE product_expiry_date END AS product_expiry_date)
    FROM src2_mock_data
)
SELECT CASE WHEN customer_age IS NULL OR customer_age < 18 THEN 'unknown' WHEN customer_age <= 24 THEN '18-24'
            WHEN customer_age <= 34 THEN '25-34' WHEN customer_age <= 44 THEN '35-44' WHEN customer_age <= 54 THEN '45-54'
            WHEN customer_age <= 64 THEN '55-64' ELSE '65+' END AS age_band,
       COUNT(DISTINCT (sale_customer_id, source)) AS customers, COUNT(*) AS orders,
       CAST(SUM(sale_total_price) AS DECIMAL(20,2)) AS revenue
FROM s WHERE sale_customer_id IS NOT NULL GROUP BY 1
