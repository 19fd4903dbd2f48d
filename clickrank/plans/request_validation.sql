-- Validity and failed rules of every request (DuckDB).
-- NaN and infinity are tested through their text form.
WITH r AS (SELECT request_id, received_at,
  list_filter([
    CASE WHEN age IS NULL OR CAST(age AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf') OR age < 15 OR age > 90 THEN 'age' END,
    CASE WHEN gender IS NULL OR regexp_replace(gender, '^\s+|\s+$', '', 'g') = '' THEN 'gender' END,
    CASE WHEN signup_method IS NULL OR lower(regexp_replace(signup_method, '^\s+|\s+$', '', 'g')) NOT IN ('basic', 'facebook', 'google') THEN 'signup_method' END,
    CASE WHEN device_type IS NULL OR regexp_replace(device_type, '^\s+|\s+$', '', 'g') = '' THEN 'device_type' END,
    CASE WHEN total_actions IS NULL OR CAST(total_actions AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf') OR total_actions < 0 OR total_actions <> floor(total_actions) THEN 'total_actions' END,
    CASE WHEN total_time IS NULL OR CAST(total_time AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf') OR total_time < 0 THEN 'total_time' END
  ], lambda x: x IS NOT NULL) AS failed_rules
  FROM score_requests)
SELECT request_id, received_at, len(failed_rules) = 0 AS valid, failed_rules FROM r
