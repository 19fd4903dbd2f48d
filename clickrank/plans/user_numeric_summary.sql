-- Statistics of the numeric training-user columns (DuckDB).
SELECT 'timestamp_first_active' AS "column", CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT CAST(timestamp_first_active AS DOUBLE) AS x FROM train_users)
UNION ALL
SELECT 'age', CAST(count(x) AS BIGINT), avg(x), stddev_samp(x), min(x), quantile_cont(x, 0.25), quantile_cont(x, 0.5), quantile_cont(x, 0.75), max(x)
FROM (SELECT CASE WHEN isnan(age) THEN NULL ELSE age END AS x FROM train_users)
UNION ALL
SELECT 'signup_flow', CAST(count(x) AS BIGINT), avg(x), stddev_samp(x), min(x), quantile_cont(x, 0.25), quantile_cont(x, 0.5), quantile_cont(x, 0.75), max(x)
FROM (SELECT CAST(signup_flow AS DOUBLE) AS x FROM train_users)
