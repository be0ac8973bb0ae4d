-- uses: star
WITH j AS (
    SELECT p.supplier_country, p.supplier_name, f.sale_total_price
    FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id AND f.product_source = p.source
    WHERE p.supplier_country IS NOT NULL AND p.supplier_country <> ''
)
SELECT supplier_country, COUNT(DISTINCT supplier_name) AS supplier_count,
       CAST(SUM(sale_total_price) AS DECIMAL(20,2)) AS total_revenue
FROM j GROUP BY supplier_country
