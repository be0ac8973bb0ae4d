WITH b AS (SELECT file_name, regexp_extract(file_name, '([^/]*)$', 1) AS base FROM csv_files)
SELECT file_name,
       CAST(CASE WHEN NOT (starts_with(base, 'MOCK_DATA') AND ends_with(base, '.csv')) THEN NULL
                 WHEN base = 'MOCK_DATA.csv' OR contains(base, ' (1).csv') OR contains(base, ' (2).csv')
                      OR contains(base, ' (3).csv') OR contains(base, ' (4).csv') THEN 1
                 WHEN contains(base, ' (5).csv') OR contains(base, ' (6).csv') OR contains(base, ' (7).csv')
                      OR contains(base, ' (8).csv') OR contains(base, ' (9).csv') THEN 2 END AS INTEGER) AS source
FROM b
