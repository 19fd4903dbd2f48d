-- Serving totals for every training user, zero-filled without events (DuckDB).
WITH s AS (SELECT regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS uid, count(action) AS ta, coalesce(sum(secs_elapsed), 0.0) AS tt
           FROM sessions WHERE user_id IS NOT NULL AND regexp_replace(user_id, '^\s+|\s+$', '', 'g') <> '' GROUP BY 1)
SELECT t.id, CAST(coalesce(s.ta, 0) AS BIGINT) AS total_actions, coalesce(s.tt, 0.0) AS total_time,
       CASE WHEN s.uid IS NULL THEN 0 ELSE 1 END AS has_session
FROM train_users t LEFT JOIN s ON s.uid = regexp_replace(t.id, '^\s+|\s+$', '', 'g')
