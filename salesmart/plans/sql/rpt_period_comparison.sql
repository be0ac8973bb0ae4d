-- uses: star
WITH t AS (
    SELECT CAST(year(date_id) AS BIGINT) AS year, CAST(month(date_id) AS BIGINT) AS month, COUNT(*) AS order_count,
           CAST(SUM(sale_quantity) AS BIGINT) AS total_quantity, CAST(SUM(sale_total_price) AS DECIMAL(20,2)) AS total_revenue,
           CAST(sign(SUM(sale_total_price * 100)) * ((2 * abs(CAST(SUM(sale_total_price * 100) AS HUGEINT)) + COUNT(sale_total_price)) // (2 * NULLIF(COUNT(sale_total_price), 0))) / 100 AS DECIMAL(10,2)) AS avg_order_value
    FROM fact_sales GROUP BY 1, 2
), p AS (
    SELECT year, month, total_revenue,
           lag(total_revenue) OVER (ORDER BY year ASC NULLS LAST, month ASC NULLS LAST) AS prev_month_revenue
    FROM t
)
SELECT year, month, total_revenue, prev_month_revenue,
       CASE WHEN prev_month_revenue IS NULL OR prev_month_revenue = 0 THEN NULL
            ELSE CAST(sign(total_revenue - prev_month_revenue) * sign(prev_month_revenue)
                      * ((2 * abs(CAST((total_revenue - prev_month_revenue) * 1000000 AS HUGEINT)) + abs(CAST(prev_month_revenue * 100 AS HUGEINT)))
                         // (2 * abs(CAST(prev_month_revenue * 100 AS HUGEINT)))) / 100 AS DECIMAL(20,2)) END AS growth_percent
FROM p ORDER BY year ASC NULLS LAST, month ASC NULLS LAST
