-- First-delivered valid requests with every model input present: absent inputs
-- take the training median (numbers) or most common value (texts, ties to the
-- smallest) (DuckDB).
WITH s AS (SELECT regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS uid, count(action) AS ta, coalesce(sum(secs_elapsed), 0.0) AS tt
           FROM sessions WHERE user_id IS NOT NULL AND regexp_replace(user_id, '^\s+|\s+$', '', 'g') <> '' GROUP BY 1),
tr AS (SELECT t.*, CAST(coalesce(s.ta, 0) AS DOUBLE) AS session_count, coalesce(s.tt, 0.0) AS total_secs
       FROM train_users t LEFT JOIN s ON s.uid = regexp_replace(t.id, '^\s+|\s+$', '', 'g')),
med AS (SELECT quantile_cont(CAST(signup_flow AS DOUBLE), 0.5) AS signup_flow FROM tr),
r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at, sent_at) AS rn FROM score_requests) WHERE rn = 1),
v AS (SELECT * FROM r WHERE NOT (
        age IS NULL OR CAST(age AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf') OR age < 15 OR age > 90
        OR gender IS NULL OR regexp_replace(gender, '^\s+|\s+$', '', 'g') = ''
        OR signup_method IS NULL OR lower(regexp_replace(signup_method, '^\s+|\s+$', '', 'g')) NOT IN ('basic', 'facebook', 'google')
        OR device_type IS NULL OR regexp_replace(device_type, '^\s+|\s+$', '', 'g') = ''
        OR total_actions IS NULL OR CAST(total_actions AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf') OR total_actions < 0 OR total_actions <> floor(total_actions)
        OR total_time IS NULL OR CAST(total_time AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf') OR total_time < 0)),
c AS (SELECT *, lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) AS g, lower(regexp_replace(device_type, '^\s+|\s+$', '', 'g')) AS d FROM v)
SELECT request_id, age,
       CASE g WHEN '-unknown-' THEN '-unknown-' WHEN 'female' THEN 'FEMALE' WHEN 'male' THEN 'MALE' WHEN 'other' THEN 'OTHER' ELSE '-unknown-' END AS gender,
       lower(regexp_replace(signup_method, '^\s+|\s+$', '', 'g')) AS signup_method,
       (SELECT signup_flow FROM med) AS signup_flow,
       (SELECT language FROM tr WHERE language IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS language,
       (SELECT affiliate_channel FROM tr WHERE affiliate_channel IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS affiliate_channel,
       (SELECT affiliate_provider FROM tr WHERE affiliate_provider IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS affiliate_provider,
       (SELECT first_affiliate_tracked FROM tr WHERE first_affiliate_tracked IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS first_affiliate_tracked,
       (SELECT signup_app FROM tr WHERE signup_app IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS signup_app,
       CASE d WHEN 'android app unknown phone/tablet' THEN 'Android App Unknown Phone/Tablet' WHEN 'android phone' THEN 'Android Phone'
              WHEN 'android tablet' THEN 'Android Tablet' WHEN 'chromebook' THEN 'Chromebook' WHEN 'connected tv' THEN 'Connected TV'
              WHEN 'desktop (other)' THEN 'Desktop (Other)' WHEN 'ipad' THEN 'iPad' WHEN 'iphone' THEN 'iPhone'
              WHEN 'linux desktop' THEN 'Linux Desktop' WHEN 'mac desktop' THEN 'Mac Desktop' WHEN 'smarttv' THEN 'SmartTV'
              WHEN 'tablet' THEN 'Tablet' WHEN 'windows desktop' THEN 'Windows Desktop' WHEN 'windows phone' THEN 'Windows Phone'
              ELSE '-unknown-' END AS first_device_type,
       (SELECT first_browser FROM tr WHERE first_browser IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS first_browser,
       total_actions AS session_count, total_time AS total_secs
FROM c
