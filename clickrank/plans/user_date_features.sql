-- Calendar features of account date and first activity (DuckDB).
WITH u AS (SELECT id, date_account_created, timestamp_first_active FROM train_users
           UNION ALL SELECT id, date_account_created, timestamp_first_active FROM test_users),
p AS (SELECT id,
             CASE WHEN regexp_full_match(date_account_created, '\d{4}-\d{2}-\d{2}')
                  THEN try_strptime(date_account_created, '%Y-%m-%d')::DATE END AS d,
             lpad(CAST(timestamp_first_active AS VARCHAR), 14, '0') AS t
      FROM u)
SELECT id,
       CAST(coalesce(year(d), 2012) AS INTEGER) AS dac_year, CAST(coalesce(month(d), 1) AS INTEGER) AS dac_month,
       CAST(coalesce(day(d), 1) AS INTEGER) AS dac_day, CAST(coalesce(isodow(d) - 1, 0) AS INTEGER) AS dac_weekday,
       CAST(coalesce(quarter(d), 1) AS INTEGER) AS dac_quarter,
       CAST(coalesce(greatest(date_diff('day', d, DATE '2014-06-30'), 0), 0) AS INTEGER) AS days_since_created,
       TRY_CAST(substr(t, 1, 4) AS INTEGER) AS tfa_year, TRY_CAST(substr(t, 5, 2) AS INTEGER) AS tfa_month,
       TRY_CAST(substr(t, 7, 2) AS INTEGER) AS tfa_day, TRY_CAST(substr(t, 9, 2) AS INTEGER) AS tfa_hour,
       CAST(coalesce(date_diff('day', try_strptime(substr(t, 1, 8), '%Y%m%d')::DATE, d), 0) AS INTEGER) AS account_gap_days
FROM p
