-- Research recipe table of training and test users (DuckDB).
WITH u AS (SELECT id, 'train' AS split, country_destination, date_account_created, timestamp_first_active, age, signup_flow,
                  gender, signup_method, language, affiliate_channel, affiliate_provider, first_affiliate_tracked, signup_app, first_device_type, first_browser
           FROM train_users
           UNION ALL
           SELECT id, 'test', NULL, date_account_created, timestamp_first_active, age, signup_flow,
                  gender, signup_method, language, affiliate_channel, affiliate_provider, first_affiliate_tracked, signup_app, first_device_type, first_browser
           FROM test_users),
k AS (SELECT *, CASE WHEN age BETWEEN 15 AND 90 AND NOT isnan(age) THEN age END AS kept,
             CASE WHEN regexp_full_match(date_account_created, '\d{4}-\d{2}-\d{2}') THEN try_strptime(date_account_created, '%Y-%m-%d')::DATE END AS d,
             lpad(CAST(timestamp_first_active AS VARCHAR), 14, '0') AS t
      FROM u),
med AS (SELECT split, quantile_cont(kept, 0.5) AS m FROM k GROUP BY split),
b AS (SELECT k.*, coalesce(kept, med.m) AS age_f FROM k JOIN med USING (split)),
f AS (SELECT id, split, coalesce(gender, '-unknown-') AS gender, coalesce(signup_method, 'nan') AS signup_method,
             coalesce(language, 'nan') AS language, coalesce(affiliate_channel, 'nan') AS affiliate_channel,
             coalesce(affiliate_provider, 'nan') AS affiliate_provider, coalesce(first_affiliate_tracked, 'untracked') AS first_affiliate_tracked,
             coalesce(signup_app, 'nan') AS signup_app, coalesce(first_device_type, 'nan') AS first_device_type,
             coalesce(first_browser, 'nan') AS first_browser FROM u),
codes AS (SELECT id, split,
  CAST(dense_rank() OVER (ORDER BY gender) - 1 AS INTEGER) AS gender,
  CAST(dense_rank() OVER (ORDER BY signup_method) - 1 AS INTEGER) AS signup_method,
  CAST(dense_rank() OVER (ORDER BY language) - 1 AS INTEGER) AS language,
  CAST(dense_rank() OVER (ORDER BY affiliate_channel) - 1 AS INTEGER) AS affiliate_channel,
  CAST(dense_rank() OVER (ORDER BY affiliate_provider) - 1 AS INTEGER) AS affiliate_provider,
  CAST(dense_rank() OVER (ORDER BY first_affiliate_tracked) - 1 AS INTEGER) AS first_affiliate_tracked,
  CAST(dense_rank() OVER (ORDER BY signup_app) - 1 AS INTEGER) AS signup_app,
  CAST(dense_rank() OVER (ORDER BY first_device_type) - 1 AS INTEGER) AS first_device_type,
  CAST(dense_rank() OVER (ORDER BY first_browser) - 1 AS INTEGER) AS first_browser
  FROM f),
ev AS (SELECT regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS user_id, coalesce(action, 'unknown') AS action,
              coalesce(action_type, 'unknown') AS action_type, coalesce(action_detail, 'unknown') AS action_detail,
              device_type, coalesce(secs_elapsed, 0) AS secs_elapsed FROM sessions),
e AS (SELECT * FROM ev WHERE user_id IS NOT NULL AND user_id <> ''),
ma AS (SELECT user_id, action AS v FROM (SELECT user_id, action, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, action) r FROM e GROUP BY 1, 2) WHERE r = 1),
md AS (SELECT user_id, device_type AS v FROM (SELECT user_id, device_type, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, device_type) r FROM e WHERE device_type IS NOT NULL GROUP BY 1, 2) WHERE r = 1),
mt AS (SELECT user_id, action_type AS v FROM (SELECT user_id, action_type, row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, action_type) r FROM e GROUP BY 1, 2) WHERE r = 1),
st AS (SELECT user_id, count(*) AS session_count, sum(secs_elapsed) AS total_secs, avg(secs_elapsed) AS mean_secs,
              quantile_cont(secs_elapsed, 0.5) AS median_secs, max(secs_elapsed) AS max_secs,
              coalesce(stddev_samp(secs_elapsed), 0) AS std_secs,
              count(DISTINCT action) AS unique_actions, count(DISTINCT device_type) AS unique_devices,
              count(DISTINCT action_type) AS unique_types, count(DISTINCT action_detail) AS unique_details,
              count(*) FILTER (WHERE action_detail IN ('booking_request', 'payment_instruments', 'payment_methods', 'pending', 'reservations', 'at_checkpoint', 'apply_reservation', 'change_or_alter', 'instant_book')) AS booking_intent_count,
              count(*) FILTER (WHERE action IN ('search_results', 'search', 'ajax_search_filter')) AS search_count,
              count(*) FILTER (WHERE action IN ('reviews', 'listing_reviews')) AS review_count
       FROM e GROUP BY 1),
p AS (SELECT st.*, ma.v AS a, md.v AS dv, mt.v AS ty FROM st LEFT JOIN ma USING (user_id) LEFT JOIN md USING (user_id) LEFT JOIN mt USING (user_id)),
pc AS (SELECT user_id, session_count, total_secs, mean_secs, median_secs, max_secs, std_secs, unique_actions, unique_devices,
              unique_types, unique_details, booking_intent_count, search_count, review_count,
              CAST(dense_rank() OVER (ORDER BY a) - 1 AS INTEGER) AS most_common_action,
              CASE WHEN dv IS NOT NULL THEN CAST(dense_rank() OVER (PARTITION BY dv IS NULL ORDER BY dv) - 1 AS INTEGER) END AS most_common_device,
              CAST(dense_rank() OVER (ORDER BY ty) - 1 AS INTEGER) AS most_common_type
       FROM p)
SELECT b.id, b.split, b.country_destination,
       CAST(coalesce(year(d), 2012) AS INTEGER) AS dac_year, CAST(coalesce(month(d), 1) AS INTEGER) AS dac_month,
       CAST(coalesce(day(d), 1) AS INTEGER) AS dac_day, CAST(coalesce(isodow(d) - 1, 0) AS INTEGER) AS dac_weekday,
       CAST(coalesce(quarter(d), 1) AS INTEGER) AS dac_quarter,
       CAST(coalesce(greatest(date_diff('day', d, DATE '2014-06-30'), 0), 0) AS INTEGER) AS days_since_created,
       TRY_CAST(substr(t, 1, 4) AS INTEGER) AS tfa_year, TRY_CAST(substr(t, 5, 2) AS INTEGER) AS tfa_month,
       TRY_CAST(substr(t, 7, 2) AS INTEGER) AS tfa_day, TRY_CAST(substr(t, 9, 2) AS INTEGER) AS tfa_hour,
       CAST(coalesce(date_diff('day', try_strptime(substr(t, 1, 8), '%Y%m%d')::DATE, d), 0) AS INTEGER) AS account_gap_days,
       CASE WHEN kept IS NULL THEN 1 ELSE 0 END AS age_missing, age_f AS age, b.signup_flow,
       CASE WHEN age_f > 0 AND age_f <= 24 THEN 0 WHEN age_f > 24 AND age_f <= 29 THEN 1 WHEN age_f > 29 AND age_f <= 34 THEN 2
            WHEN age_f > 34 AND age_f <= 39 THEN 3 WHEN age_f > 39 AND age_f <= 44 THEN 4 WHEN age_f > 44 AND age_f <= 54 THEN 5
            WHEN age_f > 54 AND age_f <= 64 THEN 6 WHEN age_f > 64 AND age_f <= 100 THEN 7 END AS age_bucket,
       codes.gender, codes.signup_method, codes.language, codes.affiliate_channel, codes.affiliate_provider,
       codes.first_affiliate_tracked, codes.signup_app, codes.first_device_type, codes.first_browser,
       CAST(coalesce(pc.session_count, 0) AS BIGINT) AS session_count, coalesce(pc.total_secs, 0) AS total_secs,
       coalesce(pc.mean_secs, 0) AS mean_secs, coalesce(pc.median_secs, 0) AS median_secs, coalesce(pc.max_secs, 0) AS max_secs,
       coalesce(pc.std_secs, 0) AS std_secs,
       CAST(coalesce(pc.unique_actions, 0) AS BIGINT) AS unique_actions, CAST(coalesce(pc.unique_devices, 0) AS BIGINT) AS unique_devices,
       CAST(coalesce(pc.unique_types, 0) AS BIGINT) AS unique_types, CAST(coalesce(pc.unique_details, 0) AS BIGINT) AS unique_details,
       CAST(coalesce(pc.booking_intent_count, 0) AS BIGINT) AS booking_intent_count,
       CAST(coalesce(pc.search_count, 0) AS BIGINT) AS search_count, CAST(coalesce(pc.review_count, 0) AS BIGINT) AS review_count,
       coalesce(pc.most_common_action, 0) AS most_common_action, coalesce(pc.most_common_device, 0) AS most_common_device,
       coalesce(pc.most_common_type, 0) AS most_common_type,
       CASE WHEN pc.user_id IS NULL THEN 0 ELSE 1 END AS has_session
FROM b JOIN codes ON codes.id = b.id AND codes.split = b.split
LEFT JOIN pc ON pc.user_id = regexp_replace(b.id, '^\s+|\s+$', '', 'g')
