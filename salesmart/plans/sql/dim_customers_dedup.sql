-- uses: star
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, source ORDER BY
        customer_first_name ASC NULLS LAST, customer_last_name ASC NULLS LAST, customer_full_name ASC NULLS LAST,
        customer_age ASC NULLS LAST, customer_email ASC NULLS LAST, customer_country ASC NULLS LAST,
        customer_postal_code ASC NULLS LAST, customer_pet_type ASC NULLS LAST, customer_pet_name ASC NULLS LAST,
        customer_pet_breed ASC NULLS LAST) AS rn
    FROM dim_customers
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
