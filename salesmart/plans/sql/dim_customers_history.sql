-- uses: star
WITH sold AS (
    SELECT DISTINCT CAST(sale_customer_id AS VARCHAR) AS customer_id, source, sale_date, customer_first_name,
           customer_last_name, CAST(customer_age AS VARCHAR) AS customer_age, customer_email, customer_country,
           customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed
    FROM u
    WHERE sale_customer_id IS NOT NULL AND sale_date IS NOT NULL
      AND NOT (source = 2 AND sale_date = DATE '1970-01-01')
),
states AS (
    SELECT * FROM sold
    QUALIFY row_number() OVER (PARTITION BY customer_id, source, sale_date ORDER BY
        customer_first_name ASC NULLS LAST, customer_last_name ASC NULLS LAST, customer_age ASC NULLS LAST,
        customer_email ASC NULLS LAST, customer_country ASC NULLS LAST, customer_postal_code ASC NULLS LAST,
        customer_pet_type ASC NULLS LAST, customer_pet_name ASC NULLS LAST, customer_pet_breed ASC NULLS LAST) = 1
),
compared AS (
    SELECT *, [lower(regexp_replace(x, '^\s+|\s+$', '', 'g')) FOR x IN
        [customer_first_name, customer_last_name, customer_age, customer_email, customer_country,
         customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed]] AS state
    FROM states
),
starts AS (
    SELECT * FROM compared
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id, source ORDER BY sale_date)
)
SELECT customer_id, source, sale_date AS valid_from,
       CAST(lead(sale_date) OVER (PARTITION BY customer_id, source ORDER BY sale_date) - 1 AS DATE) AS valid_to,
       customer_first_name, customer_last_name, customer_age, customer_email, customer_country,
       customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed
FROM starts
