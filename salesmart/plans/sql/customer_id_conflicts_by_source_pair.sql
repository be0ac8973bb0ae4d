-- uses: star
WITH alike AS (
    SELECT customer_id, source,
           CASE WHEN trim(coalesce(customer_first_name, ''), chr(9) || chr(10) || chr(13) || ' ') = '' THEN '' ELSE customer_first_name END AS customer_first_name,
           CASE WHEN trim(coalesce(customer_last_name, ''), chr(9) || chr(10) || chr(13) || ' ') = '' THEN '' ELSE customer_last_name END AS customer_last_name,
           CASE WHEN trim(coalesce(customer_age, ''), chr(9) || chr(10) || chr(13) || ' ') = '' THEN '0' ELSE customer_age END AS customer_age,
           CASE WHEN trim(coalesce(customer_email, ''), chr(9) || chr(10) || chr(13) || ' ') = '' THEN '' ELSE customer_email END AS customer_email,
           CASE WHEN trim(coalesce(customer_country, ''), chr(9) || chr(10) || chr(13) || ' ') = '' THEN '' ELSE customer_country END AS customer_country,
           CASE WHEN trim(coalesce(customer_postal_code, ''), chr(9) || chr(10) || chr(13) || ' ') = '' THEN '' ELSE customer_postal_code END AS customer_postal_code,
           CASE WHEN trim(coalesce(customer_pet_type, ''), chr(9) || chr(10) || chr(13) || ' ') = '' THEN '' ELSE customer_pet_type END AS customer_pet_type,
           CASE WHEN trim(coalesce(customer_pet_name, ''), chr(9) || chr(10) || chr(13) || ' ') = '' THEN '' ELSE customer_pet_name END AS customer_pet_name,
           CASE WHEN trim(coalesce(customer_pet_breed, ''), chr(9) || chr(10) || chr(13) || ' ') = '' THEN '' ELSE customer_pet_breed END AS customer_pet_breed
    FROM dim_customers
), variants AS (
    SELECT customer_id, customer_first_name, customer_last_name, customer_age, customer_email, customer_country, customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed,
           MAX(CAST(source = 1 AS INT)) AS in1, MAX(CAST(source = 2 AS INT)) AS in2
    FROM alike GROUP BY ALL
), emails AS (
    SELECT customer_id, lower(trim(customer_email, chr(9) || chr(10) || chr(13) || ' ')) AS email
    FROM alike WHERE customer_email <> '' GROUP BY ALL HAVING COUNT(DISTINCT source) = 2
)
SELECT customer_id, CAST(SUM(in1) AS BIGINT) AS source1_variants, CAST(SUM(in2) AS BIGINT) AS source2_variants,
       CAST(SUM(in1 * in2) AS BIGINT) AS shared_variants,
       (SELECT COUNT(*) FROM emails e WHERE e.customer_id = v.customer_id) AS shared_emails
FROM variants v GROUP BY customer_id
HAVING SUM(in1) > 0 AND SUM(in2) > 0 AND (SUM(in1) > SUM(in1 * in2) OR SUM(in2) > SUM(in1 * in2))
