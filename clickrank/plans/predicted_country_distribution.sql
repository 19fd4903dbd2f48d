-- How often each destination was served first (DuckDB).
WITH c AS (SELECT top1_country, count(*) AS n FROM prediction_log WHERE top1_country IS NOT NULL GROUP BY 1)
SELECT top1_country, CAST(n AS BIGINT) AS count, n / sum(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n DESC, top1_country) AS INTEGER) AS position FROM c
