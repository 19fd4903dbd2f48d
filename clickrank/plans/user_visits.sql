-- Visits split by pauses of over 30 minutes, found event by event (DuckDB).
WITH ev AS (
  SELECT regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS u,
         CASE WHEN action IS NULL OR action = 'nan' THEN 'Unknown' ELSE action END AS action,
         CASE WHEN action_type IS NULL OR action_type = 'nan' THEN 'Unknown' ELSE action_type END AS action_type,
         CASE WHEN action_detail IS NULL OR action_detail = 'nan' THEN 'Unknown' ELSE action_detail END AS action_detail,
         CASE WHEN device_type IS NULL OR device_type = 'nan' THEN 'Unknown' ELSE device_type END AS device_type,
         coalesce(secs_elapsed, 0) AS secs_elapsed, "timestamp" AS ts, seq
  FROM sessions WHERE "timestamp" IS NOT NULL),
d AS (SELECT u, action, action_type, action_detail, device_type, secs_elapsed, ts, min(seq) AS seq
      FROM ev WHERE u NOT IN ('', 'nan', 'Unknown') GROUP BY ALL),
g AS (SELECT *, ts - lag(ts) OVER (PARTITION BY u ORDER BY ts, seq) AS gap FROM d),
v AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > INTERVAL 30 MINUTES THEN 1 ELSE 0 END)
                OVER (PARTITION BY u ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS visit FROM g)
SELECT u AS user_id, CAST(visit AS BIGINT) AS visit, min(ts) AS started_at, max(ts) AS ended_at,
       date_diff('microsecond', min(ts), max(ts)) / 1e6 AS seconds, count(*) AS actions,
       first(action ORDER BY ts, seq) AS entry_action, last(action ORDER BY ts, seq) AS exit_action,
       max(CASE WHEN action_detail IN ('booking_request', 'payment_instruments', 'payment_methods', 'pending', 'reservations',
           'at_checkpoint', 'apply_reservation', 'change_or_alter', 'instant_book') THEN 1 ELSE 0 END) AS booking_intent
FROM v GROUP BY u, visit
