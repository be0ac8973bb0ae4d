WITH u AS (
    SELECT 1 AS source, * FROM src1_mock_data
    UNION ALL
    SELECT 2 AS source, * FROM src2_mock_data
),
dim_customers AS (
    SELECT CAST(sale_customer_id AS VARCHAR) AS customer_id, source,
           customer_first_name, customer_last_name,
           customer_first_name || ' ' || customer_last_name AS customer_full_name,
           CAST(customer_age AS VARCHAR) AS customer_age, customer_email, customer_country,
           customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed
    FROM u WHERE sale_customer_id IS NOT NULL
),
dim_sellers AS (
    SELECT CAST(sale_seller_id AS VARCHAR) AS seller_id, source, seller_first_name, seller_last_name,
           seller_first_name || ' ' || seller_last_name AS seller_full_name,
           seller_email, seller_country, seller_postal_code
    FROM u WHERE sale_seller_id IS NOT NULL
),
dim_products AS (
    SELECT CAST(sale_product_id AS VARCHAR) AS product_id, source, product_name, product_category,
           CAST(product_price AS VARCHAR) AS product_price, CAST(product_rating AS VARCHAR) AS product_rating,
           CAST(product_reviews AS VARCHAR) AS product_reviews, supplier_name, supplier_country
    FROM u WHERE sale_product_id IS NOT NULL
),
dim_stores AS (
    SELECT CAST(row_number() OVER (ORDER BY store_name ASC NULLS LAST, store_city ASC NULLS LAST,
                                   store_country ASC NULLS LAST) AS BIGINT) AS store_id,
           store_name, store_city, store_country
    FROM (SELECT DISTINCT store_name, store_city, store_country FROM u WHERE store_name IS NOT NULL)
),
fact_sales AS (
    SELECT CAST(u.sale_customer_id AS VARCHAR) AS customer_id, u.source AS customer_source,
           CAST(u.sale_seller_id AS VARCHAR) AS seller_id, u.source AS seller_source,
           CAST(u.sale_product_id AS VARCHAR) AS product_id, u.source AS product_source,
           CAST(COALESCE(st.store_id, -1) AS BIGINT) AS store_id, u.sale_date AS date_id,
           u.sale_quantity, u.sale_total_price
    FROM u LEFT JOIN dim_stores st ON u.store_name = st.store_name AND u.store_city = st.store_city
    WHERE u.sale_customer_id IS NOT NULL
)
