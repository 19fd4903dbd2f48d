-- Five largest destinations and one Others row (DuckDB).
WITH c AS (SELECT country_destination AS label, count(*) AS n FROM train_users WHERE country_destination IS NOT NULL GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, label) AS pos FROM c),
t AS (SELECT sum(n) AS total FROM c)
SELECT label, CAST(n AS BIGINT) AS count, n / total AS share FROM r, t WHERE pos <= 5
UNION ALL
SELECT 'Others', CAST(coalesce(sum(n) FILTER (WHERE pos > 5), 0) AS BIGINT), coalesce(sum(n) FILTER (WHERE pos > 5), 0) / max(total) FROM r, t
