-- First and last action per user in event order (DuckDB).
WITH ev AS (
  SELECT coalesce(regexp_replace(user_id, '^\s+|\s+$', '', 'g'), 'Unknown') AS user_id,
         CASE WHEN action IS NULL OR action = 'nan' THEN 'Unknown' ELSE action END AS action,
         action_type, action_detail, device_type, secs_elapsed, "timestamp" AS ts, seq
  FROM sessions),
d AS (SELECT user_id, action, action_type, action_detail, device_type, secs_elapsed, ts, min(seq) AS seq
      FROM ev GROUP BY user_id, action, action_type, action_detail, device_type, secs_elapsed, ts),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, seq ASC) AS r1,
             row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS FIRST, seq DESC) AS r2 FROM d)
SELECT user_id, max(CASE WHEN r1 = 1 THEN action END) AS first_action, max(CASE WHEN r2 = 1 THEN action END) AS last_action,
       max(CASE WHEN r1 = 1 THEN seq END) AS first_seq, max(CASE WHEN r2 = 1 THEN seq END) AS last_seq
FROM o GROUP BY user_id
