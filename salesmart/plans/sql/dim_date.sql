SELECT d AS date_id, CAST(year(d) AS BIGINT) AS year, CAST(month(d) AS BIGINT) AS month,
       CAST(day(d) AS BIGINT) AS day, CAST(quarter(d) AS BIGINT) AS quarter,
       dayname(d) AS day_of_week,
       CASE WHEN month(d) IN (12, 1, 2) THEN 'Winter' WHEN month(d) IN (3, 4, 5) THEN 'Spring'
            WHEN month(d) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season
FROM (SELECT sale_date AS d FROM src1_mock_data WHERE sale_date IS NOT NULL
      UNION SELECT sale_date FROM src2_mock_data WHERE sale_date IS NOT NULL)
