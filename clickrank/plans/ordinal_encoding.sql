-- Test users coded with training vocabularies, -1 when unseen (DuckDB).
WITH tr AS (SELECT
    CASE WHEN gender IS NULL OR gender = '-unknown-' THEN 'Unknown' ELSE gender END AS gender,
    CASE WHEN signup_method IS NULL OR signup_method = '-unknown-' THEN 'Unknown' ELSE signup_method END AS signup_method,
    CAST(signup_flow AS VARCHAR) AS signup_flow,
    CASE WHEN language IS NULL OR language = '-unknown-' THEN 'Unknown' ELSE language END AS language,
    CASE WHEN affiliate_channel IS NULL OR affiliate_channel = '-unknown-' THEN 'Unknown' ELSE affiliate_channel END AS affiliate_channel,
    CASE WHEN affiliate_provider IS NULL OR affiliate_provider = '-unknown-' THEN 'Unknown' ELSE affiliate_provider END AS affiliate_provider,
    CASE WHEN first_affiliate_tracked IS NULL OR first_affiliate_tracked = '-unknown-' THEN 'Unknown' ELSE first_affiliate_tracked END AS first_affiliate_tracked,
    CASE WHEN signup_app IS NULL OR signup_app = '-unknown-' THEN 'Unknown' ELSE signup_app END AS signup_app,
    CASE WHEN first_device_type IS NULL OR first_device_type = '-unknown-' THEN 'Unknown' ELSE first_device_type END AS first_device_type,
    CASE WHEN first_browser IS NULL OR first_browser = '-unknown-' THEN 'Unknown' ELSE first_browser END AS first_browser
  FROM train_users),
te AS (SELECT id,
    CASE WHEN gender IS NULL OR gender = '-unknown-' THEN 'Unknown' ELSE gender END AS gender,
    CASE WHEN signup_method IS NULL OR signup_method = '-unknown-' THEN 'Unknown' ELSE signup_method END AS signup_method,
    CAST(signup_flow AS VARCHAR) AS signup_flow,
    CASE WHEN language IS NULL OR language = '-unknown-' THEN 'Unknown' ELSE language END AS language,
    CASE WHEN affiliate_channel IS NULL OR affiliate_channel = '-unknown-' THEN 'Unknown' ELSE affiliate_channel END AS affiliate_channel,
    CASE WHEN affiliate_provider IS NULL OR affiliate_provider = '-unknown-' THEN 'Unknown' ELSE affiliate_provider END AS affiliate_provider,
    CASE WHEN first_affiliate_tracked IS NULL OR first_affiliate_tracked = '-unknown-' THEN 'Unknown' ELSE first_affiliate_tracked END AS first_affiliate_tracked,
    CASE WHEN signup_app IS NULL OR signup_app = '-unknown-' THEN 'Unknown' ELSE signup_app END AS signup_app,
    CASE WHEN first_device_type IS NULL OR first_device_type = '-unknown-' THEN 'Unknown' ELSE first_device_type END AS first_device_type,
    CASE WHEN first_browser IS NULL OR first_browser = '-unknown-' THEN 'Unknown' ELSE first_browser END AS first_browser
  FROM test_users),
v AS (SELECT col, val, CAST(row_number() OVER (PARTITION BY col ORDER BY val) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT col, val FROM (UNPIVOT tr ON COLUMNS(*) INTO NAME col VALUE val)))
SELECT id,
  coalesce((SELECT code FROM v WHERE col = 'gender' AND val = te.gender), -1) AS gender,
  coalesce((SELECT code FROM v WHERE col = 'signup_method' AND val = te.signup_method), -1) AS signup_method,
  coalesce((SELECT code FROM v WHERE col = 'signup_flow' AND val = te.signup_flow), -1) AS signup_flow,
  coalesce((SELECT code FROM v WHERE col = 'language' AND val = te.language), -1) AS language,
  coalesce((SELECT code FROM v WHERE col = 'affiliate_channel' AND val = te.affiliate_channel), -1) AS affiliate_channel,
  coalesce((SELECT code FROM v WHERE col = 'affiliate_provider' AND val = te.affiliate_provider), -1) AS affiliate_provider,
  coalesce((SELECT code FROM v WHERE col = 'first_affiliate_tracked' AND val = te.first_affiliate_tracked), -1) AS first_affiliate_tracked,
  coalesce((SELECT code FROM v WHERE col = 'signup_app' AND val = te.signup_app), -1) AS signup_app,
  coalesce((SELECT code FROM v WHERE col = 'first_device_type' AND val = te.first_device_type), -1) AS first_device_type,
  coalesce((SELECT code FROM v WHERE col = 'first_browser' AND val = te.first_browser), -1) AS first_browser
FROM te
