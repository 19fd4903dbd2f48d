-- Users of each channel from signup to booking (DuckDB).  Repeated events change no step.
WITH ev AS (
  SELECT coalesce(nullif(regexp_replace(user_id, '^\s+|\s+$', '', 'g'), 'nan'), 'Unknown') AS u, action, action_detail, "timestamp" AS ts, seq
  FROM sessions WHERE "timestamp" IS NOT NULL),
seen AS (SELECT DISTINCT u FROM ev),
search AS (SELECT u, ts, seq FROM ev WHERE action IN ('search_results', 'search', 'ajax_search_filter')
           QUALIFY row_number() OVER (PARTITION BY u ORDER BY ts, seq) = 1),
intent AS (SELECT e.u, min(e.ts) AS ts FROM ev e JOIN search s ON s.u = e.u AND (e.ts > s.ts OR (e.ts = s.ts AND e.seq > s.seq))
           WHERE e.action_detail IN ('booking_request', 'payment_instruments', 'payment_methods', 'pending', 'reservations',
                 'at_checkpoint', 'apply_reservation', 'change_or_alter', 'instant_book') GROUP BY e.u),
users AS (
  SELECT CASE WHEN affiliate_channel IS NULL OR affiliate_channel = '-unknown-' THEN 'Unknown' ELSE affiliate_channel END AS affiliate_channel,
         seen.u IS NOT NULL AS active, search.u IS NOT NULL AS searched, intent.u IS NOT NULL AS intended,
         coalesce(try_cast(t.date_first_booking AS DATE) >= CAST(intent.ts AS DATE), false) AS booked
  FROM (SELECT *, regexp_replace(id, '^\s+|\s+$', '', 'g') AS tid FROM train_users) t
  LEFT JOIN seen ON seen.u = tid LEFT JOIN search ON search.u = tid LEFT JOIN intent ON intent.u = tid),
steps AS (
  SELECT affiliate_channel, 1 AS step, 'signup' AS name, count(*) AS users FROM users GROUP BY 1
  UNION ALL SELECT affiliate_channel, 2, 'activity', count_if(active) FROM users GROUP BY 1
  UNION ALL SELECT affiliate_channel, 3, 'search', count_if(searched) FROM users GROUP BY 1
  UNION ALL SELECT affiliate_channel, 4, 'intent', count_if(intended) FROM users GROUP BY 1
  UNION ALL SELECT affiliate_channel, 5, 'booking', count_if(booked) FROM users GROUP BY 1)
SELECT affiliate_channel, step, name, CAST(users AS BIGINT) AS users,
       users / first_value(users) OVER w AS share_of_signups, users / nullif(lag(users) OVER w, 0) AS share_of_previous
FROM steps WINDOW w AS (PARTITION BY affiliate_channel ORDER BY step)
