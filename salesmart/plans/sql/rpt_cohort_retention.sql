WITH s AS (
    SELECT 1 AS source, * FROM src1_mock_data
    UNION ALL
    SELECT 2 AS source, * REPLACE (
        CASE WHEN sale_date = DATE '1970-01-01' THEN NULL ELSE sale_date END AS sale_date,
        CASE WHEN product_release_date = DATE '1970-01-01' THEN NULL ELSE product_release_date END AS product_release_date,
        CASE WHEN product_expiry_date = DATE '1970-01-01' THEN NULL ELSE product_expiry_date END AS product_expiry_date)
    FROM src2_mock_data
), a AS (
    SELECT DISTINCT sale_customer_id AS cid, source, date_trunc('month', sale_date) AS m
    FROM s WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL
), f AS (
    SELECT cid, source, MIN(m) AS cohort FROM a GROUP BY 1, 2
), sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT CAST(f.cohort AS DATE) AS cohort, CAST(date_diff('month', f.cohort, a.m) AS INTEGER) AS months_since,
       sizes.cohort_size, COUNT(*) AS active, COUNT(*) / sizes.cohort_size AS retention
FROM a JOIN f USING (cid, source) JOIN sizes USING (cohort)
GROUP BY 1, 2, 3
