-- Codes of nine columns fitted on training and test users together (DuckDB).
WITH u AS (
  SELECT id, 'train' AS split, gender, signup_method, language, affiliate_channel, affiliate_provider, first_affiliate_tracked, signup_app, first_device_type, first_browser FROM train_users
  UNION ALL
  SELECT id, 'test', gender, signup_method, language, affiliate_channel, affiliate_provider, first_affiliate_tracked, signup_app, first_device_type, first_browser FROM test_users),
f AS (SELECT id, split, coalesce(gender, '-unknown-') AS gender, coalesce(signup_method, 'nan') AS signup_method,
             coalesce(language, 'nan') AS language, coalesce(affiliate_channel, 'nan') AS affiliate_channel,
             coalesce(affiliate_provider, 'nan') AS affiliate_provider, coalesce(first_affiliate_tracked, 'untracked') AS first_affiliate_tracked,
             coalesce(signup_app, 'nan') AS signup_app, coalesce(first_device_type, 'nan') AS first_device_type,
             coalesce(first_browser, 'nan') AS first_browser FROM u)
SELECT id, split,
  CAST(dense_rank() OVER (ORDER BY gender) - 1 AS INTEGER) AS gender,
  CAST(dense_rank() OVER (ORDER BY signup_method) - 1 AS INTEGER) AS signup_method,
  CAST(dense_rank() OVER (ORDER BY language) - 1 AS INTEGER) AS language,
  CAST(dense_rank() OVER (ORDER BY affiliate_channel) - 1 AS INTEGER) AS affiliate_channel,
  CAST(dense_rank() OVER (ORDER BY affiliate_provider) - 1 AS INTEGER) AS affiliate_provider,
  CAST(dense_rank() OVER (ORDER BY first_affiliate_tracked) - 1 AS INTEGER) AS first_affiliate_tracked,
  CAST(dense_rank() OVER (ORDER BY signup_app) - 1 AS INTEGER) AS signup_app,
  CAST(dense_rank() OVER (ORDER BY first_device_type) - 1 AS INTEGER) AS first_device_type,
  CAST(dense_rank() OVER (ORDER BY first_browser) - 1 AS INTEGER) AS first_browser
FROM f
