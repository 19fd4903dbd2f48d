-- Time-of-day flags of each user's first timestamp (DuckDB).
WITH u AS (SELECT coalesce(regexp_replace(user_id, '^\s+|\s+$', '', 'g'), 'Unknown') AS user_id, hour(min("timestamp")) AS h
           FROM sessions GROUP BY 1)
SELECT user_id,
       CASE WHEN h BETWEEN 6 AND 11 THEN 1 ELSE 0 END AS tod_morning,
       CASE WHEN h BETWEEN 12 AND 17 THEN 1 ELSE 0 END AS tod_afternoon,
       CASE WHEN h BETWEEN 18 AND 21 THEN 1 ELSE 0 END AS tod_evening,
       CASE WHEN h >= 22 OR h <= 5 THEN 1 ELSE 0 END AS tod_night
FROM u
