-- Count, share and position of each training destination (DuckDB).
WITH c AS (SELECT country_destination, count(*) AS n FROM train_users WHERE country_destination IS NOT NULL GROUP BY 1)
SELECT country_destination, CAST(n AS BIGINT) AS count, n / sum(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n DESC, country_destination) AS INTEGER) AS position
FROM c
