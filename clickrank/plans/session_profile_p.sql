-- Modular-pipeline profile: 25 features per user of the cleaned click log (DuckDB).
WITH ev AS (
  SELECT CASE WHEN u IS NULL OR u = 'nan' THEN 'Unknown' ELSE u END AS user_id,
         CASE WHEN action IS NULL OR action = 'nan' THEN 'Unknown' ELSE action END AS action,
         CASE WHEN action_type IS NULL OR action_type = 'nan' THEN 'Unknown' ELSE action_type END AS action_type,
         CASE WHEN action_detail IS NULL OR action_detail = 'nan' THEN 'Unknown' ELSE action_detail END AS action_detail,
         CASE WHEN device_type IS NULL OR device_type = 'nan' THEN 'Unknown' ELSE device_type END AS device_type,
         coalesce(secs_elapsed, 0) AS secs_elapsed, "timestamp" AS ts, seq
  FROM (SELECT *, regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS u FROM sessions)),
d AS (SELECT user_id, action, action_type, action_detail, device_type, secs_elapsed, ts, min(seq) AS seq
      FROM ev GROUP BY user_id, action, action_type, action_detail, device_type, secs_elapsed, ts),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, seq) AS rn,
             count(*) OVER (PARTITION BY user_id) AS n FROM d),
ac AS (SELECT user_id, action, count(*) AS c, min(rn) AS fr FROM o GROUP BY user_id, action),
dc AS (SELECT user_id, device_type, count(*) AS c, min(rn) AS fr FROM o GROUP BY user_id, device_type),
top_a AS (SELECT user_id, action AS top_action FROM (
            SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY c DESC, fr) AS r FROM ac) WHERE r = 1),
top_d AS (SELECT user_id, device_type AS most_used_device FROM (
            SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY c DESC, fr) AS r FROM dc) WHERE r = 1),
ent AS (SELECT user_id, -sum((c / tot) * log2(c / tot)) AS h
        FROM (SELECT *, sum(c) OVER (PARTITION BY user_id) AS tot FROM ac) GROUP BY user_id),
g AS (SELECT user_id, count(*) AS n, count(DISTINCT action) AS ua, count(DISTINCT action_type) AS ut,
             count(DISTINCT device_type) AS ud, count(ts) AS k, min(ts) AS s0, max(ts) AS s1,
             sum(secs_elapsed) AS secs,
             max(CASE WHEN rn = 1 THEN action END) AS first_action,
             max(CASE WHEN rn = n THEN action END) AS last_action
      FROM o GROUP BY user_id),
a AS (SELECT max(ts) AS anchor FROM d),
m AS (SELECT g.*, CASE WHEN k > 0 THEN date_diff('microsecond', s0, s1) / 1e6 ELSE 0.0 END AS dur, hour(s0) AS h0 FROM g)
SELECT m.user_id, CAST(n AS BIGINT) AS total_actions, CAST(ua AS BIGINT) AS unique_actions,
       CAST(ut AS BIGINT) AS unique_action_types, CAST(ud AS BIGINT) AS unique_devices,
       top_a.top_action, first_action, last_action, top_d.most_used_device,
       s0 AS session_start, s1 AS session_end, dur AS session_duration,
       CASE WHEN k >= 2 THEN dur / (k - 1) ELSE 0.0 END AS avg_time_between_actions,
       coalesce(date_diff('microsecond', s1, anchor) / 1e6, 0.0) AS recency_gap,
       CASE WHEN k > 0 THEN n / greatest(dur / 86400.0, 1.0) ELSE 0.0 END AS session_count_per_day,
       CASE WHEN h0 BETWEEN 6 AND 11 THEN 1 ELSE 0 END AS tod_morning,
       CASE WHEN h0 BETWEEN 12 AND 17 THEN 1 ELSE 0 END AS tod_afternoon,
       CASE WHEN h0 BETWEEN 18 AND 21 THEN 1 ELSE 0 END AS tod_evening,
       CASE WHEN h0 >= 22 OR h0 <= 5 THEN 1 ELSE 0 END AS tod_night,
       secs AS total_secs_elapsed, secs / n AS avg_secs_elapsed,
       greatest(coalesce(ent.h, 0.0), 0.0) AS action_entropy,
       n / greatest(dur, 1.0) AS actions_per_second,
       ua / (n + 1) AS action_diversity_ratio,
       ud / greatest(n, 1) AS device_diversity_ratio,
       CASE WHEN n > 50 THEN 1 ELSE 0 END AS high_activity_flag
FROM m CROSS JOIN a
LEFT JOIN top_a ON top_a.user_id = m.user_id
LEFT JOIN top_d ON top_d.user_id = m.user_id
LEFT JOIN ent ON ent.user_id = m.user_id
