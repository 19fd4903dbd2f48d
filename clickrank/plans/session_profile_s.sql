-- Serving profile: non-null actions and total seconds per user (DuckDB).
SELECT user_id, CAST(count(action) AS BIGINT) AS total_actions, coalesce(sum(secs_elapsed), 0.0) AS total_time
FROM (SELECT regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS user_id, action, secs_elapsed FROM sessions)
WHERE user_id IS NOT NULL AND user_id <> ''
GROUP BY user_id
