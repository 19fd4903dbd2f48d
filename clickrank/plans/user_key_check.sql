-- Row and trimmed-id counts per user table, and cross-table overlap (DuckDB).
WITH a AS (SELECT 'train_users' AS "table", regexp_replace(id, '^\s+|\s+$', '', 'g') AS k FROM train_users
           UNION ALL SELECT 'test_users', regexp_replace(id, '^\s+|\s+$', '', 'g') FROM test_users),
o AS (SELECT count(*) AS overlap FROM (SELECT k FROM a WHERE k IS NOT NULL GROUP BY k HAVING count(DISTINCT "table") > 1))
SELECT "table", CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT k) AS BIGINT) AS distinct_ids,
       CAST(count(*) - count(DISTINCT k) AS BIGINT) AS excess, CAST(max(overlap) AS BIGINT) AS overlap,
       count(*) = count(DISTINCT k) AND max(overlap) = 0 AS passed
FROM a, o GROUP BY "table"
