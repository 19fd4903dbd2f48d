-- One-row summary of the training users (DuckDB).
SELECT CAST(count(*) AS BIGINT) AS rows, 16 AS columns, true AS has_target, 'string' AS target_type,
       CAST(count(DISTINCT country_destination) AS BIGINT) AS target_classes,
       ['date_first_booking', 'timestamp_first_active'] AS leaked
FROM train_users
