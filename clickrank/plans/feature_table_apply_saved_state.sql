-- Test users turned into preset-P feature rows with the state fitted on the
-- training users: training age median, vocabularies (-1 when unseen) and
-- frequency shares (0 when unseen) (DuckDB).
WITH ctr AS (
WITH m AS (SELECT quantile_cont(age, 0.5) AS med FROM train_users WHERE age BETWEEN 15 AND 90 AND NOT isnan(age)),
u AS (SELECT *, CASE WHEN regexp_full_match(date_account_created, '\d{4}-\d{2}-\d{2}')
                     THEN try_strptime(date_account_created, '%Y-%m-%d')::DATE END AS d
      FROM train_users)
SELECT regexp_replace(id, '^\s+|\s+$', '', 'g') AS id,
       CASE WHEN gender IS NULL OR gender = '-unknown-' THEN 'Unknown' ELSE gender END AS gender,
       CASE WHEN age BETWEEN 15 AND 90 AND NOT isnan(age) THEN age ELSE (SELECT med FROM m) END AS age,
       CASE WHEN signup_method IS NULL OR signup_method = '-unknown-' THEN 'Unknown' ELSE signup_method END AS signup_method,
       signup_flow,
       CASE WHEN language IS NULL OR language = '-unknown-' THEN 'Unknown' ELSE language END AS language,
       CASE WHEN affiliate_channel IS NULL OR affiliate_channel = '-unknown-' THEN 'Unknown' ELSE affiliate_channel END AS affiliate_channel,
       CASE WHEN affiliate_provider IS NULL OR affiliate_provider = '-unknown-' THEN 'Unknown' ELSE affiliate_provider END AS affiliate_provider,
       CASE WHEN first_affiliate_tracked IS NULL OR first_affiliate_tracked = '-unknown-' THEN 'Unknown' ELSE first_affiliate_tracked END AS first_affiliate_tracked,
       CASE WHEN signup_app IS NULL OR signup_app = '-unknown-' THEN 'Unknown' ELSE signup_app END AS signup_app,
       CASE WHEN first_device_type IS NULL OR first_device_type = '-unknown-' THEN 'Unknown' ELSE first_device_type END AS first_device_type,
       CASE WHEN first_browser IS NULL OR first_browser = '-unknown-' THEN 'Unknown' ELSE first_browser END AS first_browser,
       CAST(coalesce(year(d), 0) AS INTEGER) AS dac_year, CAST(coalesce(month(d), 0) AS INTEGER) AS dac_month,
       CAST(coalesce(day(d), 0) AS INTEGER) AS dac_day, CAST(coalesce(isodow(d) - 1, 0) AS INTEGER) AS dac_weekday,
       CAST(coalesce(quarter(d), 0) AS INTEGER) AS dac_quarter,
       country_destination
FROM u
),
cte AS (
WITH m AS (SELECT quantile_cont(age, 0.5) AS med FROM train_users WHERE age BETWEEN 15 AND 90 AND NOT isnan(age)),
u AS (SELECT *, CASE WHEN regexp_full_match(date_account_created, '\d{4}-\d{2}-\d{2}')
                     THEN try_strptime(date_account_created, '%Y-%m-%d')::DATE END AS d
      FROM test_users)
SELECT regexp_replace(id, '^\s+|\s+$', '', 'g') AS id,
       CASE WHEN gender IS NULL OR gender = '-unknown-' THEN 'Unknown' ELSE gender END AS gender,
       CASE WHEN age BETWEEN 15 AND 90 AND NOT isnan(age) THEN age ELSE (SELECT med FROM m) END AS age,
       CASE WHEN signup_method IS NULL OR signup_method = '-unknown-' THEN 'Unknown' ELSE signup_method END AS signup_method,
       signup_flow,
       CASE WHEN language IS NULL OR language = '-unknown-' THEN 'Unknown' ELSE language END AS language,
       CASE WHEN affiliate_channel IS NULL OR affiliate_channel = '-unknown-' THEN 'Unknown' ELSE affiliate_channel END AS affiliate_channel,
       CASE WHEN affiliate_provider IS NULL OR affiliate_provider = '-unknown-' THEN 'Unknown' ELSE affiliate_provider END AS affiliate_provider,
       CASE WHEN first_affiliate_tracked IS NULL OR first_affiliate_tracked = '-unknown-' THEN 'Unknown' ELSE first_affiliate_tracked END AS first_affiliate_tracked,
       CASE WHEN signup_app IS NULL OR signup_app = '-unknown-' THEN 'Unknown' ELSE signup_app END AS signup_app,
       CASE WHEN first_device_type IS NULL OR first_device_type = '-unknown-' THEN 'Unknown' ELSE first_device_type END AS first_device_type,
       CASE WHEN first_browser IS NULL OR first_browser = '-unknown-' THEN 'Unknown' ELSE first_browser END AS first_browser,
       CAST(coalesce(year(d), 0) AS INTEGER) AS dac_year, CAST(coalesce(month(d), 0) AS INTEGER) AS dac_month,
       CAST(coalesce(day(d), 0) AS INTEGER) AS dac_day, CAST(coalesce(isodow(d) - 1, 0) AS INTEGER) AS dac_weekday,
       CAST(coalesce(quarter(d), 0) AS INTEGER) AS dac_quarter
FROM u
),
sp AS (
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
),
j AS (SELECT c.id, c.gender, c.age, c.signup_method, CAST(c.signup_flow AS VARCHAR) AS signup_flow, c.language, c.affiliate_channel, c.affiliate_provider, c.first_affiliate_tracked, c.signup_app, c.first_device_type, c.first_browser, c.dac_year, c.dac_month, c.dac_day, c.dac_weekday, c.dac_quarter, c.country_destination, CAST(coalesce(sp.total_actions, 0) AS BIGINT) AS total_actions, CAST(coalesce(sp.unique_actions, 0) AS BIGINT) AS unique_actions, CAST(coalesce(sp.unique_action_types, 0) AS BIGINT) AS unique_action_types, CAST(coalesce(sp.unique_devices, 0) AS BIGINT) AS unique_devices, coalesce(sp.top_action, 'None') AS top_action, coalesce(sp.first_action, 'None') AS first_action, coalesce(sp.last_action, 'None') AS last_action, coalesce(sp.most_used_device, 'None') AS most_used_device, sp.session_start, sp.session_end, coalesce(sp.session_duration, 0) AS session_duration, coalesce(sp.avg_time_between_actions, 0) AS avg_time_between_actions, coalesce(sp.recency_gap, 0) AS recency_gap, coalesce(sp.session_count_per_day, 0) AS session_count_per_day, coalesce(sp.tod_morning, 0) AS tod_morning, coalesce(sp.tod_afternoon, 0) AS tod_afternoon, coalesce(sp.tod_evening, 0) AS tod_evening, coalesce(sp.tod_night, 0) AS tod_night, coalesce(sp.total_secs_elapsed, 0) AS total_secs_elapsed, coalesce(sp.avg_secs_elapsed, 0) AS avg_secs_elapsed, coalesce(sp.action_entropy, 0) AS action_entropy, coalesce(sp.actions_per_second, 0) AS actions_per_second, coalesce(sp.action_diversity_ratio, 0) AS action_diversity_ratio, coalesce(sp.device_diversity_ratio, 0) AS device_diversity_ratio, coalesce(sp.high_activity_flag, 0) AS high_activity_flag, CASE WHEN sp.user_id IS NULL THEN 1 ELSE 0 END AS no_session FROM ctr c LEFT JOIN sp ON sp.user_id = c.id),
jt AS (SELECT c.id, c.gender, c.age, c.signup_method, CAST(c.signup_flow AS VARCHAR) AS signup_flow, c.language, c.affiliate_channel, c.affiliate_provider, c.first_affiliate_tracked, c.signup_app, c.first_device_type, c.first_browser, c.dac_year, c.dac_month, c.dac_day, c.dac_weekday, c.dac_quarter, CAST(coalesce(sp.total_actions, 0) AS BIGINT) AS total_actions, CAST(coalesce(sp.unique_actions, 0) AS BIGINT) AS unique_actions, CAST(coalesce(sp.unique_action_types, 0) AS BIGINT) AS unique_action_types, CAST(coalesce(sp.unique_devices, 0) AS BIGINT) AS unique_devices, coalesce(sp.top_action, 'None') AS top_action, coalesce(sp.first_action, 'None') AS first_action, coalesce(sp.last_action, 'None') AS last_action, coalesce(sp.most_used_device, 'None') AS most_used_device, sp.session_start, sp.session_end, coalesce(sp.session_duration, 0) AS session_duration, coalesce(sp.avg_time_between_actions, 0) AS avg_time_between_actions, coalesce(sp.recency_gap, 0) AS recency_gap, coalesce(sp.session_count_per_day, 0) AS session_count_per_day, coalesce(sp.tod_morning, 0) AS tod_morning, coalesce(sp.tod_afternoon, 0) AS tod_afternoon, coalesce(sp.tod_evening, 0) AS tod_evening, coalesce(sp.tod_night, 0) AS tod_night, coalesce(sp.total_secs_elapsed, 0) AS total_secs_elapsed, coalesce(sp.avg_secs_elapsed, 0) AS avg_secs_elapsed, coalesce(sp.action_entropy, 0) AS action_entropy, coalesce(sp.actions_per_second, 0) AS actions_per_second, coalesce(sp.action_diversity_ratio, 0) AS action_diversity_ratio, coalesce(sp.device_diversity_ratio, 0) AS device_diversity_ratio, coalesce(sp.high_activity_flag, 0) AS high_activity_flag, CASE WHEN sp.user_id IS NULL THEN 1 ELSE 0 END AS no_session FROM cte c LEFT JOIN sp ON sp.user_id = c.id),
voc AS (SELECT col, val, CAST(row_number() OVER (PARTITION BY col ORDER BY val) - 1 AS INTEGER) AS code
        FROM (SELECT DISTINCT col, val FROM (UNPIVOT (SELECT gender, signup_method, signup_flow, language, affiliate_channel, affiliate_provider, first_affiliate_tracked, signup_app, first_device_type, first_browser FROM j) ON COLUMNS(*) INTO NAME col VALUE val))),
fr AS (SELECT col, val, count(*) / (SELECT count(*) FROM j) AS f
       FROM (UNPIVOT (SELECT top_action, first_action, last_action, most_used_device FROM j) ON COLUMNS(*) INTO NAME col VALUE val) GROUP BY col, val)
SELECT id, coalesce((SELECT code FROM voc WHERE col = 'gender' AND val = jt.gender), -1) AS gender, age, coalesce((SELECT code FROM voc WHERE col = 'signup_method' AND val = jt.signup_method), -1) AS signup_method, coalesce((SELECT code FROM voc WHERE col = 'signup_flow' AND val = jt.signup_flow), -1) AS signup_flow, coalesce((SELECT code FROM voc WHERE col = 'language' AND val = jt.language), -1) AS language, coalesce((SELECT code FROM voc WHERE col = 'affiliate_channel' AND val = jt.affiliate_channel), -1) AS affiliate_channel, coalesce((SELECT code FROM voc WHERE col = 'affiliate_provider' AND val = jt.affiliate_provider), -1) AS affiliate_provider, coalesce((SELECT code FROM voc WHERE col = 'first_affiliate_tracked' AND val = jt.first_affiliate_tracked), -1) AS first_affiliate_tracked, coalesce((SELECT code FROM voc WHERE col = 'signup_app' AND val = jt.signup_app), -1) AS signup_app, coalesce((SELECT code FROM voc WHERE col = 'first_device_type' AND val = jt.first_device_type), -1) AS first_device_type, coalesce((SELECT code FROM voc WHERE col = 'first_browser' AND val = jt.first_browser), -1) AS first_browser, dac_year, dac_month, dac_day, dac_weekday, dac_quarter, total_actions, unique_actions, unique_action_types, unique_devices, coalesce((SELECT f FROM fr WHERE col = 'top_action' AND val = jt.top_action), 0.0) AS top_action, coalesce((SELECT f FROM fr WHERE col = 'first_action' AND val = jt.first_action), 0.0) AS first_action, coalesce((SELECT f FROM fr WHERE col = 'last_action' AND val = jt.last_action), 0.0) AS last_action, coalesce((SELECT f FROM fr WHERE col = 'most_used_device' AND val = jt.most_used_device), 0.0) AS most_used_device, session_start, session_end, session_duration, avg_time_between_actions, recency_gap, session_count_per_day, tod_morning, tod_afternoon, tod_evening, tod_night, total_secs_elapsed, avg_secs_elapsed, action_entropy, actions_per_second, action_diversity_ratio, device_diversity_ratio, high_activity_flag, no_session
FROM jt
