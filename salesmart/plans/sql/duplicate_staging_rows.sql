WITH c1 AS (SELECT *, COUNT(*) AS copies FROM src1_mock_data GROUP BY ALL),
     c2 AS (SELECT *, COUNT(*) AS copies FROM src2_mock_data GROUP BY ALL)
SELECT 1 AS source, CAST(SUM(copies) AS BIGINT) AS row_count, COUNT(*) AS distinct_count,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS repeated_rows, CAST(MAX(copies) AS BIGINT) AS max_copies FROM c1
UNION ALL
SELECT 2, CAST(SUM(copies) AS BIGINT), COUNT(*), CAST(SUM(copies) - COUNT(*) AS BIGINT), CAST(MAX(copies) AS BIGINT) FROM c2
