-- Top, first and last action and main device of every user, encoded by the
-- share of training users with that value (None for users without events) (DuckDB).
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
ta AS (SELECT user_id, action AS v FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY c DESC, fr) AS r FROM ac) WHERE r = 1),
td AS (SELECT user_id, device_type AS v FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY c DESC, fr) AS r FROM dc) WHERE r = 1),
fl AS (SELECT user_id, max(CASE WHEN rn = 1 THEN action END) AS fa, max(CASE WHEN rn = n THEN action END) AS la FROM o GROUP BY user_id),
users AS (SELECT regexp_replace(id, '^\s+|\s+$', '', 'g') AS id, 'train' AS split FROM train_users
          UNION ALL SELECT regexp_replace(id, '^\s+|\s+$', '', 'g'), 'test' FROM test_users),
p AS (SELECT users.id, users.split,
             coalesce(ta.v, 'None') AS top_action, coalesce(fl.fa, 'None') AS first_action,
             coalesce(fl.la, 'None') AS last_action, coalesce(td.v, 'None') AS most_used_device
      FROM users LEFT JOIN ta ON ta.user_id = users.id LEFT JOIN td ON td.user_id = users.id
      LEFT JOIN fl ON fl.user_id = users.id),
n_train AS (SELECT count(*) AS nt FROM p WHERE split = 'train'),
share AS (SELECT col, val, count(*) / max(nt) AS f
          FROM (UNPIVOT (SELECT top_action, first_action, last_action, most_used_device FROM p WHERE split = 'train')
                ON COLUMNS(*) INTO NAME col VALUE val), n_train
          GROUP BY col, val)
SELECT p.id, p.split,
       coalesce((SELECT f FROM share WHERE col = 'top_action' AND val = p.top_action), 0.0) AS top_action_freq,
       coalesce((SELECT f FROM share WHERE col = 'first_action' AND val = p.first_action), 0.0) AS first_action_freq,
       coalesce((SELECT f FROM share WHERE col = 'last_action' AND val = p.last_action), 0.0) AS last_action_freq,
       coalesce((SELECT f FROM share WHERE col = 'most_used_device' AND val = p.most_used_device), 0.0) AS most_used_device_freq
FROM p
