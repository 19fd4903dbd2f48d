-- Most frequent action and device per user, ties to the value seen first (DuckDB).
WITH ev AS (
  SELECT coalesce(regexp_replace(user_id, '^\s+|\s+$', '', 'g'), 'Unknown') AS user_id,
         CASE WHEN action IS NULL OR action = 'nan' THEN 'Unknown' ELSE action END AS action,
         action_type, action_detail,
         CASE WHEN device_type IS NULL OR device_type = 'nan' THEN 'Unknown' ELSE device_type END AS device_type,
         secs_elapsed, "timestamp" AS ts, seq
  FROM sessions),
d AS (SELECT user_id, action, action_type, action_detail, device_type, secs_elapsed, ts, min(seq) AS seq
      FROM ev GROUP BY user_id, action, action_type, action_detail, device_type, secs_elapsed, ts),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, seq) AS rn FROM d),
a AS (SELECT user_id, action, count(*) c, min(rn) fr FROM o GROUP BY user_id, action),
v AS (SELECT user_id, device_type, count(*) c, min(rn) fr FROM o GROUP BY user_id, device_type),
ta AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY c DESC, fr) r FROM a) WHERE r = 1),
tv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY c DESC, fr) r FROM v) WHERE r = 1)
SELECT ta.user_id, ta.action AS top_action, CAST(ta.c AS BIGINT) AS top_action_count,
       tv.device_type AS most_used_device, CAST(tv.c AS BIGINT) AS device_count
FROM ta JOIN tv USING (user_id)
