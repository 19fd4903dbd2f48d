-- Balanced class weights n / (K * n_c) (DuckDB).
WITH c AS (SELECT country_destination, count(*) AS n FROM train_users WHERE country_destination IS NOT NULL GROUP BY 1)
SELECT country_destination, CAST(n AS BIGINT) AS rows, sum(n) OVER () / (count(*) OVER () * n) AS weight FROM c
