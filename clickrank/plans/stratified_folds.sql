-- Five stratified folds: users ranked within their class by the seeded hash
-- of their id (first 8 hex digits of md5('42:' || id)), then id; fold = rank mod 5 (DuckDB).
WITH u AS (SELECT id, country_destination,
                  CAST(('0x' || substr(md5('42:' || id), 1, 8)) AS BIGINT) AS h
           FROM train_users WHERE country_destination IS NOT NULL)
SELECT id, country_destination,
       CAST((row_number() OVER (PARTITION BY country_destination ORDER BY h, id) - 1) % 5 AS INTEGER) AS fold
FROM u
