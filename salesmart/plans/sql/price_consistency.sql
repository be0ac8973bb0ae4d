WITH u AS (
    SELECT 1 AS source, * FROM src1_mock_data UNION ALL SELECT 2 AS source, * FROM src2_mock_data
)
SELECT source, product_category, COUNT(*) AS sales,
       COUNT(*) FILTER (WHERE product_price * sale_quantity <> sale_total_price) AS mismatched,
       CAST(SUM(product_price * sale_quantity - sale_total_price) FILTER (WHERE product_price * sale_quantity <> sale_total_price)
            AS DECIMAL(22,2)) AS difference
FROM u WHERE product_price IS NOT NULL AND sale_quantity IS NOT NULL AND sale_total_price IS NOT NULL
GROUP BY 1, 2
