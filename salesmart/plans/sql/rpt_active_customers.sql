WITH bought AS (
    SELECT DISTINCT source, id, date_trunc('month', day)::DATE AS month FROM (
        SELECT 1 AS source, sale_customer_id AS id, sale_date AS day FROM src1_mock_data
        UNION ALL
        SELECT 2, sale_customer_id, nullif(sale_date, DATE '1970-01-01') FROM src2_mock_data)
    WHERE day IS NOT NULL AND id NOT IN (0, 1)),
months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM bought)
SELECT m.month,
       count(DISTINCT (b.source, b.id)) FILTER (b.month = m.month) AS customers,
       count(DISTINCT (b.source, b.id)) FILTER (b.month > m.month - INTERVAL 3 MONTH) AS customers_3m,
       count(DISTINCT (b.source, b.id)) FILTER (b.month > m.month - INTERVAL 12 MONTH) AS customers_12m,
       count(DISTINCT (b.source, b.id)) FILTER (year(b.month) = year(m.month)) AS customers_ytd
FROM months m LEFT JOIN bought b ON b.month <= m.month
GROUP BY m.month
