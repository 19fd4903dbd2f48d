-- Steps from each action to the next one in a user's history (DuckDB).
WITH ev AS (
  SELECT CASE WHEN u IS NULL OR u = 'nan' THEN 'Unknown' ELSE u END AS user_id,
         CASE WHEN action IS NULL OR action = 'nan' THEN 'Unknown' ELSE action END AS action,
         CASE WHEN action_type IS NULL OR action_type = 'nan' THEN 'Unknown' ELSE action_type END AS action_type,
         CASE WHEN action_detail IS NULL OR action_detail = 'nan' THEN 'Unknown' ELSE action_detail END AS action_detail,
         CASE WHEN device_type IS NULL OR device_type = 'nan' THEN 'Unknown' ELSE device_type END AS device_type,
         coalesce(secs_elapsed, 0) AS secs_elapsed, "timestamp", seq
  FROM (SELECT *, regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS u FROM sessions)),
d AS (SELECT user_id, action, action_type, action_detail, device_type, secs_elapsed, "timestamp", min(seq) AS seq
      FROM ev GROUP BY ALL),
n AS (SELECT user_id, action, lead(action) OVER (PARTITION BY user_id ORDER BY "timestamp" ASC NULLS LAST, seq) AS next_action
      FROM d WHERE user_id NOT IN ('Unknown', ''))
SELECT action, next_action, count(*) AS transitions, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY action) AS probability
FROM n WHERE next_action IS NOT NULL GROUP BY action, next_action
