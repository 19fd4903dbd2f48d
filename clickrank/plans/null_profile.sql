-- Null counts and percentages per table and column (DuckDB).
WITH t AS (
  SELECT 'train_users' AS "table", c.column_name AS "column", c.null_count, c.rows FROM (
    UNPIVOT (SELECT count(*) AS rows,
                    count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE date_account_created IS NULL) AS date_account_created,
                    count(*) FILTER (WHERE timestamp_first_active IS NULL) AS timestamp_first_active,
                    count(*) FILTER (WHERE date_first_booking IS NULL) AS date_first_booking, count(*) FILTER (WHERE gender IS NULL) AS gender,
                    count(*) FILTER (WHERE age IS NULL OR isnan(age)) AS age, count(*) FILTER (WHERE signup_method IS NULL) AS signup_method,
                    count(*) FILTER (WHERE signup_flow IS NULL) AS signup_flow, count(*) FILTER (WHERE language IS NULL) AS language,
                    count(*) FILTER (WHERE affiliate_channel IS NULL) AS affiliate_channel, count(*) FILTER (WHERE affiliate_provider IS NULL) AS affiliate_provider,
                    count(*) FILTER (WHERE first_affiliate_tracked IS NULL) AS first_affiliate_tracked, count(*) FILTER (WHERE signup_app IS NULL) AS signup_app,
                    count(*) FILTER (WHERE first_device_type IS NULL) AS first_device_type, count(*) FILTER (WHERE first_browser IS NULL) AS first_browser,
                    count(*) FILTER (WHERE country_destination IS NULL) AS country_destination
             FROM train_users)
    ON COLUMNS(* EXCLUDE (rows)) INTO NAME column_name VALUE null_count) c
  UNION ALL
  SELECT 'test_users', c.column_name, c.null_count, c.rows FROM (
    UNPIVOT (SELECT count(*) AS rows,
                    count(*) FILTER (WHERE id IS NULL) AS id, count(*) FILTER (WHERE date_account_created IS NULL) AS date_account_created,
                    count(*) FILTER (WHERE timestamp_first_active IS NULL) AS timestamp_first_active,
                    count(*) FILTER (WHERE gender IS NULL) AS gender,
                    count(*) FILTER (WHERE age IS NULL OR isnan(age)) AS age, count(*) FILTER (WHERE signup_method IS NULL) AS signup_method,
                    count(*) FILTER (WHERE signup_flow IS NULL) AS signup_flow, count(*) FILTER (WHERE language IS NULL) AS language,
                    count(*) FILTER (WHERE affiliate_channel IS NULL) AS affiliate_channel, count(*) FILTER (WHERE affiliate_provider IS NULL) AS affiliate_provider,
                    count(*) FILTER (WHERE first_affiliate_tracked IS NULL) AS first_affiliate_tracked, count(*) FILTER (WHERE signup_app IS NULL) AS signup_app,
                    count(*) FILTER (WHERE first_device_type IS NULL) AS first_device_type, count(*) FILTER (WHERE first_browser IS NULL) AS first_browser
             FROM test_users)
    ON COLUMNS(* EXCLUDE (rows)) INTO NAME column_name VALUE null_count) c
  UNION ALL
  SELECT 'sessions', c.column_name, c.null_count, c.rows FROM (
    UNPIVOT (SELECT count(*) AS rows,
                    count(*) FILTER (WHERE user_id IS NULL) AS user_id, count(*) FILTER (WHERE action IS NULL) AS action,
                    count(*) FILTER (WHERE action_type IS NULL) AS action_type, count(*) FILTER (WHERE action_detail IS NULL) AS action_detail,
                    count(*) FILTER (WHERE device_type IS NULL) AS device_type, count(*) FILTER (WHERE secs_elapsed IS NULL OR isnan(secs_elapsed)) AS secs_elapsed,
                    count(*) FILTER (WHERE "timestamp" IS NULL) AS "timestamp", count(*) FILTER (WHERE seq IS NULL) AS seq
             FROM sessions)
    ON COLUMNS(* EXCLUDE (rows)) INTO NAME column_name VALUE null_count) c)
SELECT "table", "column", CAST(null_count AS BIGINT) AS null_count,
       CAST(round(CAST(100.0 * null_count / rows AS DECIMAL(38, 12)), 2) AS DOUBLE) AS null_pct
FROM t WHERE null_count > 0
