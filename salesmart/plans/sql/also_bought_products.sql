WITH bought AS (
    SELECT DISTINCT source, sale_customer_id AS customer, sale_product_id AS product
    FROM (SELECT 1 AS source, sale_customer_id, sale_product_id FROM src1_mock_data
          UNION ALL
          SELECT 2 AS source, sale_customer_id, sale_product_id FROM src2_mock_data)
    WHERE sale_customer_id NOT IN (0, 1) AND sale_product_id <> 0
),
buyers AS (SELECT source, product, COUNT(*) AS buyers FROM bought GROUP BY ALL),
ranked AS (
    SELECT a.source, a.product, b.product AS other, COUNT(*) AS customers,
           row_number() OVER (PARTITION BY a.source, a.product ORDER BY COUNT(*) DESC, b.product) AS rank
    FROM bought a JOIN bought b ON a.source = b.source AND a.customer = b.customer AND a.product <> b.product
    GROUP BY a.source, a.product, b.product
)
SELECT product AS product_id, source, rank, other AS also_product_id, customers,
       CAST(customers AS DOUBLE) / buyers AS share
FROM ranked JOIN buyers USING (source, product)
WHERE rank <= 5
