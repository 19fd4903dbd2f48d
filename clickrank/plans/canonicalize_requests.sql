-- Request fields in the serving model's spellings (DuckDB).
WITH r AS (SELECT *, lower(regexp_replace(gender, '^\s+|\s+$', '', 'g')) AS g, lower(regexp_replace(device_type, '^\s+|\s+$', '', 'g')) AS d
           FROM score_requests)
SELECT request_id, received_at, age,
       CASE g WHEN '-unknown-' THEN '-unknown-' WHEN 'female' THEN 'FEMALE' WHEN 'male' THEN 'MALE' WHEN 'other' THEN 'OTHER' ELSE '-unknown-' END AS gender,
       lower(regexp_replace(signup_method, '^\s+|\s+$', '', 'g')) AS signup_method,
       CASE d WHEN 'android app unknown phone/tablet' THEN 'Android App Unknown Phone/Tablet' WHEN 'android phone' THEN 'Android Phone'
              WHEN 'android tablet' THEN 'Android Tablet' WHEN 'chromebook' THEN 'Chromebook' WHEN 'connected tv' THEN 'Connected TV'
              WHEN 'desktop (other)' THEN 'Desktop (Other)' WHEN 'ipad' THEN 'iPad' WHEN 'iphone' THEN 'iPhone'
              WHEN 'linux desktop' THEN 'Linux Desktop' WHEN 'mac desktop' THEN 'Mac Desktop' WHEN 'smarttv' THEN 'SmartTV'
              WHEN 'tablet' THEN 'Tablet' WHEN 'windows desktop' THEN 'Windows Desktop' WHEN 'windows phone' THEN 'Windows Phone'
              ELSE '-unknown-' END AS first_device_type,
       total_actions AS session_count, total_time AS total_secs
FROM r
