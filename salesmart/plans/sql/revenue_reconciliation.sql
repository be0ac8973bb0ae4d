-- uses: star
WITH st AS (
    SELECT source, COUNT(*) AS staging_rows, CAST(SUM(sale_total_price) AS DECIMAL(20,2)) AS staging_revenue
    FROM u WHERE sale_customer_id IS NOT NULL GROUP BY 1
), f AS (
    SELECT customer_source AS source, COUNT(*) AS fact_rows, CAST(SUM(sale_total_price) AS DECIMAL(20,2)) AS fact_revenue,
           COUNT(*) FILTER (WHERE store_id = -1) AS unmatched_store_rows
    FROM fact_sales GROUP BY 1
)
SELECT t.source, COALESCE(staging_rows, 0) AS staging_rows, staging_revenue, COALESCE(fact_rows, 0) AS fact_rows,
       fact_revenue, COALESCE(unmatched_store_rows, 0) AS unmatched_store_rows
FROM (VALUES (1), (2)) t(source) LEFT JOIN st USING (source) LEFT JOIN f USING (source)
