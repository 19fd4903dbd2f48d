-- Users with and without activity per table, and unmatched log users (DuckDB).
WITH l AS (SELECT DISTINCT regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS uid FROM sessions WHERE user_id IS NOT NULL),
u AS (SELECT 'train_users' AS "table", regexp_replace(id, '^\s+|\s+$', '', 'g') AS uid FROM train_users
      UNION ALL SELECT 'test_users', regexp_replace(id, '^\s+|\s+$', '', 'g') FROM test_users),
x AS (SELECT count(*) AS unmatched FROM l WHERE uid NOT IN (SELECT uid FROM u))
SELECT "table", CAST(count(*) AS BIGINT) AS users,
       CAST(count(*) FILTER (WHERE uid IN (SELECT uid FROM l)) AS BIGINT) AS with_events,
       CAST(count(*) FILTER (WHERE uid NOT IN (SELECT uid FROM l)) AS BIGINT) AS without_events,
       count(*) FILTER (WHERE uid IN (SELECT uid FROM l)) / count(*) AS share_with_events,
       CAST(max(x.unmatched) AS BIGINT) AS unmatched_log_users
FROM u, x GROUP BY "table"
