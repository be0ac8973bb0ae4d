-- uses: star
WITH x AS (SELECT 1)
SELECT CAST(row_number() OVER (ORDER BY date_id ASC NULLS LAST, customer_id ASC NULLS LAST, customer_source ASC NULLS LAST,
              seller_id ASC NULLS LAST, seller_source ASC NULLS LAST, product_id ASC NULLS LAST,
              product_source ASC NULLS LAST, store_id ASC NULLS LAST, sale_quantity ASC NULLS LAST,
              sale_total_price ASC NULLS LAST) AS BIGINT) AS sale_id, *
FROM fact_sales
