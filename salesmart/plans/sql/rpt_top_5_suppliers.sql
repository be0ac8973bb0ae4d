-- uses: star
WITH j AS (
    SELECT p.supplier_name, p.supplier_country, p.product_id, f.sale_quantity, f.sale_total_price
    FROM fact_sales f JOIN dim_products p ON f.product_id = p.product_id AND f.product_source = p.source
    WHERE p.supplier_name IS NOT NULL AND p.supplier_name <> ''
), g AS (
    SELECT supplier_name, supplier_country, COUNT(DISTINCT product_id) AS product_count,
           CAST(SUM(sale_quantity) AS BIGINT) AS total_quantity, CAST(SUM(sale_total_price) AS DECIMAL(20,2)) AS total_revenue
    FROM j GROUP BY supplier_name, supplier_country
)
SELECT * FROM g ORDER BY total_revenue DESC NULLS LAST, supplier_name ASC NULLS LAST, supplier_country ASC NULLS LAST,
         product_count ASC NULLS LAST, total_quantity ASC NULLS LAST LIMIT 5
