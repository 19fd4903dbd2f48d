-- Served inputs by month against those of labelled training users (DuckDB).
WITH s AS (SELECT regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS uid, count(action) AS ta, coalesce(sum(secs_elapsed), 0.0) AS tt
           FROM sessions WHERE user_id IS NOT NULL AND regexp_replace(user_id, '^\s+|\s+$', '', 'g') <> '' GROUP BY 1),
base AS (SELECT NULL AS month, age, gender, signup_method, first_device_type AS device, coalesce(s.ta, 0) AS ta, coalesce(s.tt, 0.0) AS tt
         FROM train_users t LEFT JOIN s ON s.uid = regexp_replace(t.id, '^\s+|\s+$', '', 'g') WHERE country_destination IS NOT NULL),
log AS (SELECT strftime(createdAt, '%Y-%m') AS month, input.age AS age, input.gender AS gender, input.signup_method AS signup_method,
               input.device_type AS device, input.total_actions AS ta, input.total_time AS tt FROM prediction_log),
both_sides AS (SELECT * FROM base UNION ALL SELECT * FROM log),
texts AS (
  SELECT month, input, coalesce(nullif(lower(regexp_replace(v, '^\s+|\s+$', '', 'g')), ''), '-unknown-') AS value
  FROM (SELECT month, 'gender' AS input, gender AS v FROM both_sides UNION ALL SELECT month, 'signup_method', signup_method FROM both_sides
        UNION ALL SELECT month, 'device_type', device FROM both_sides)),
numbers AS (
  SELECT month, input, CASE WHEN isnan(v) OR (input = 'age' AND (v < 15 OR v > 90)) THEN NULL ELSE v END AS value
  FROM (SELECT month, 'age' AS input, CAST(age AS DOUBLE) AS v FROM both_sides UNION ALL SELECT month, 'total_actions', CAST(ta AS DOUBLE) FROM both_sides
        UNION ALL SELECT month, 'total_time', tt FROM both_sides)),
months AS (SELECT DISTINCT month FROM log),
text_points AS (SELECT m.month, t.input, t.value, count_if(t.month IS NOT NULL) AS a, count_if(t.month IS NULL) AS b
                FROM months m JOIN texts t ON t.month = m.month OR t.month IS NULL GROUP BY ALL),
number_points AS (SELECT m.month, t.input, t.value, count_if(t.month IS NOT NULL) AS a, count_if(t.month IS NULL) AS b
                  FROM months m JOIN numbers t ON t.month = m.month OR t.month IS NULL WHERE t.value IS NOT NULL GROUP BY ALL),
text_shares AS (SELECT *, a / sum(a) OVER w AS pa, b / sum(b) OVER w AS pb FROM text_points WINDOW w AS (PARTITION BY month, input)),
number_shares AS (
  SELECT *, sum(a) OVER o / nullif(sum(a) OVER w, 0) AS pa, sum(b) OVER o / nullif(sum(b) OVER w, 0) AS pb
  FROM number_points WINDOW w AS (PARTITION BY month, input), o AS (PARTITION BY month, input ORDER BY value)),
drifts AS (SELECT month, input, sum(a) AS served, sum(b) AS trained, sum(abs(pa - pb)) / 2 AS drift FROM text_shares GROUP BY 1, 2
           UNION ALL SELECT month, input, sum(a), sum(b), max(abs(pa - pb)) FROM number_shares GROUP BY 1, 2)
SELECT month, input, CAST(served AS BIGINT) AS served, CAST(trained AS BIGINT) AS trained, drift FROM drifts
