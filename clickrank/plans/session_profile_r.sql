-- Research preset activity profile (DuckDB).
WITH ev AS (
  SELECT regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS user_id,
         coalesce(action, 'unknown') AS action, coalesce(action_type, 'unknown') AS action_type,
         coalesce(action_detail, 'unknown') AS action_detail, device_type,
         coalesce(secs_elapsed, 0) AS secs_elapsed
  FROM sessions),
e AS (SELECT * FROM ev WHERE user_id IS NOT NULL AND user_id <> ''),
ma AS (SELECT user_id, action AS v FROM (SELECT user_id, action, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, action) r FROM e GROUP BY user_id, action) WHERE r = 1),
md AS (SELECT user_id, device_type AS v FROM (SELECT user_id, device_type, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, device_type) r FROM e WHERE device_type IS NOT NULL GROUP BY user_id, device_type) WHERE r = 1),
mt AS (SELECT user_id, action_type AS v FROM (SELECT user_id, action_type, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, action_type) r FROM e GROUP BY user_id, action_type) WHERE r = 1),
s AS (SELECT user_id, count(*) AS session_count, sum(secs_elapsed) AS total_secs, avg(secs_elapsed) AS mean_secs,
             quantile_cont(secs_elapsed, 0.5) AS median_secs, max(secs_elapsed) AS max_secs,
             coalesce(stddev_samp(secs_elapsed), 0) AS std_secs,
             count(DISTINCT action) AS unique_actions, count(DISTINCT device_type) AS unique_devices,
             count(DISTINCT action_type) AS unique_types, count(DISTINCT action_detail) AS unique_details,
             count(*) FILTER (WHERE action_detail IN ('booking_request', 'payment_instruments', 'payment_methods', 'pending', 'reservations', 'at_checkpoint', 'apply_reservation', 'change_or_alter', 'instant_book')) AS booking_intent_count,
             count(*) FILTER (WHERE action IN ('search_results', 'search', 'ajax_search_filter')) AS search_count,
             count(*) FILTER (WHERE action IN ('reviews', 'listing_reviews')) AS review_count
      FROM e GROUP BY user_id)
SELECT s.user_id, CAST(session_count AS BIGINT) AS session_count, total_secs, mean_secs, median_secs, max_secs, std_secs,
       CAST(unique_actions AS BIGINT) AS unique_actions, CAST(unique_devices AS BIGINT) AS unique_devices,
       CAST(unique_types AS BIGINT) AS unique_types, CAST(unique_details AS BIGINT) AS unique_details,
       CAST(booking_intent_count AS BIGINT) AS booking_intent_count, CAST(search_count AS BIGINT) AS search_count,
       CAST(review_count AS BIGINT) AS review_count,
       ma.v AS most_common_action, md.v AS most_common_device, mt.v AS most_common_type
FROM s LEFT JOIN ma USING (user_id) LEFT JOIN md USING (user_id) LEFT JOIN mt USING (user_id)
