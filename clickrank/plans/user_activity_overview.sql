-- Activity overview per user of both user tables (DuckDB).
WITH ev AS (
  SELECT regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS user_id,
         CASE WHEN action IS NULL OR action = 'nan' THEN 'Unknown' ELSE action END AS action,
         action_type, action_detail,
         CASE WHEN device_type IS NULL OR device_type = 'nan' THEN 'Unknown' ELSE device_type END AS device_type,
         coalesce(secs_elapsed, 0) AS secs_elapsed, "timestamp" AS ts, seq
  FROM sessions),
d AS (SELECT user_id, action, action_type, action_detail, device_type, secs_elapsed, ts, min(seq) AS seq
      FROM ev WHERE user_id IS NOT NULL
      GROUP BY user_id, action, action_type, action_detail, device_type, secs_elapsed, ts),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, seq) AS rn,
             count(*) OVER (PARTITION BY user_id) AS n
      FROM d),
ac AS (SELECT user_id, action, count(*) AS c, min(rn) AS fr FROM o GROUP BY user_id, action),
dc AS (SELECT user_id, device_type, count(*) AS c, min(rn) AS fr FROM o GROUP BY user_id, device_type),
top_a AS (SELECT user_id, action AS top_action FROM (
            SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY c DESC, fr) AS r FROM ac) WHERE r = 1),
top_d AS (SELECT user_id, device_type AS most_used_device FROM (
            SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY c DESC, fr) AS r FROM dc) WHERE r = 1),
ent AS (SELECT user_id, count(*) AS ua, -sum((c / tot) * log2(c / tot)) AS h
        FROM (SELECT *, sum(c) OVER (PARTITION BY user_id) AS tot FROM ac) GROUP BY user_id),
fl AS (SELECT user_id, count(*) AS total,
              max(CASE WHEN rn = 1 THEN action END) AS first_action,
              max(CASE WHEN rn = n THEN action END) AS last_action,
              count(DISTINCT device_type) AS ud
       FROM o GROUP BY user_id),
u AS (SELECT regexp_replace(id, '^\s+|\s+$', '', 'g') AS id FROM train_users
      UNION ALL SELECT regexp_replace(id, '^\s+|\s+$', '', 'g') FROM test_users)
SELECT u.id,
       CAST(coalesce(fl.total, 0) AS BIGINT) AS total_actions,
       CAST(coalesce(ent.ua, 0) AS BIGINT) AS unique_actions,
       CAST(coalesce(fl.ud, 0) AS BIGINT) AS unique_devices,
       coalesce(top_a.top_action, 'None') AS top_action,
       coalesce(fl.first_action, 'None') AS first_action,
       coalesce(fl.last_action, 'None') AS last_action,
       coalesce(top_d.most_used_device, 'None') AS most_used_device,
       coalesce(ent.h, 0.0) AS action_entropy,
       CASE WHEN fl.total IS NULL THEN 1 ELSE 0 END AS no_session
FROM u LEFT JOIN fl ON fl.user_id = u.id LEFT JOIN ent ON ent.user_id = u.id
       LEFT JOIN top_a ON top_a.user_id = u.id LEFT JOIN top_d ON top_d.user_id = u.id
