-- Activity span and rates per user (DuckDB).
WITH ev AS (
  SELECT coalesce(regexp_replace(user_id, '^\s+|\s+$', '', 'g'), 'Unknown') AS user_id,
         coalesce(action, 'Unknown') AS action, action_type, action_detail,
         coalesce(device_type, 'Unknown') AS device_type, secs_elapsed, "timestamp" AS ts
  FROM sessions),
d AS (SELECT DISTINCT * FROM ev),
g AS (SELECT user_id, count(*) AS n, count(ts) AS k, min(ts) AS session_start, max(ts) AS session_end,
             count(DISTINCT action) AS ua, count(DISTINCT device_type) AS ud
      FROM d GROUP BY user_id),
s AS (SELECT *, CASE WHEN k > 0 THEN date_diff('microsecond', session_start, session_end) / 1e6 ELSE 0.0 END AS dur FROM g)
SELECT user_id, session_start, session_end, dur AS session_duration,
       CASE WHEN k >= 2 THEN dur / (k - 1) ELSE 0.0 END AS avg_time_between_actions,
       CASE WHEN k > 0 THEN n / greatest(dur / 86400.0, 1.0) ELSE 0.0 END AS session_count_per_day,
       n / greatest(dur, 1.0) AS actions_per_second,
       ua / (n + 1) AS action_diversity_ratio,
       ud / n AS device_diversity_ratio,
       CASE WHEN n > 50 THEN 1 ELSE 0 END AS high_activity_flag
FROM s
