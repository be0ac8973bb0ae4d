WITH spellings AS (
    SELECT store_name, store_city, count(*) AS row_count,
           lower(trim(regexp_replace(store_name, '\s+', ' ', 'g'))) AS name,
           lower(trim(regexp_replace(store_city, '\s+', ' ', 'g'))) AS city
    FROM (SELECT store_name, store_city FROM src1_mock_data UNION ALL SELECT store_name, store_city FROM src2_mock_data)
    GROUP BY store_name, store_city),
named AS (SELECT * FROM spellings WHERE name <> '' AND city <> ''),
close AS (
    SELECT a.store_name, a.store_city, a.row_count, b.store_name AS suggested_name, b.store_city AS suggested_city,
           b.row_count AS suggested_count, (levenshtein(a.name, b.name) + levenshtein(a.city, b.city))::INT AS distance,
           row_number() OVER (PARTITION BY a.store_name, a.store_city ORDER BY b.row_count DESC, b.store_name, b.store_city) AS place
    FROM named a JOIN named b ON levenshtein(a.name, b.name) + levenshtein(a.city, b.city) <= 1)
SELECT * EXCLUDE (place) FROM close
WHERE place = 1 AND (store_name, store_city) <> (suggested_name, suggested_city)
