-- uses: star
WITH g AS (
    SELECT customer_id, source, COUNT(*) AS rows,
           COUNT(DISTINCT (customer_first_name, customer_last_name, customer_age, customer_email, customer_country,
                           customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed)) AS variants,
           COUNT(DISTINCT customer_email) AS emails
    FROM dim_customers GROUP BY 1, 2
)
SELECT * FROM g WHERE variants > 1
