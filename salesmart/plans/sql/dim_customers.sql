-- uses: star
WITH x AS (SELECT 1)
SELECT * FROM dim_customers
