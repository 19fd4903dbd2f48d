-- Training users cleaned as the modular pipeline does (DuckDB).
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
