-- Serving inputs per training user: three population-standardised numbers,
-- then one-hot gender, signup method and device over sorted training values (DuckDB).
WITH m AS (SELECT quantile_cont(age, 0.5) AS med FROM train_users WHERE age BETWEEN 15 AND 100 AND NOT isnan(age)),
s AS (SELECT regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS uid, count(action) AS ta, coalesce(sum(secs_elapsed), 0.0) AS tt
      FROM sessions WHERE user_id IS NOT NULL AND regexp_replace(user_id, '^\s+|\s+$', '', 'g') <> '' GROUP BY 1),
x AS (SELECT t.id,
             CASE WHEN t.age BETWEEN 15 AND 100 AND NOT isnan(t.age) THEN t.age ELSE (SELECT med FROM m) END AS age,
             upper(t.gender) AS g,
             CASE WHEN lower(t.signup_method) IN ('basic', 'facebook', 'google') THEN lower(t.signup_method) ELSE 'basic' END AS sm,
             coalesce(t.first_device_type, '-unknown-') AS dv,
             CAST(coalesce(s.ta, 0) AS DOUBLE) AS ta, coalesce(s.tt, 0.0) AS tt, t.country_destination
      FROM train_users t LEFT JOIN s ON s.uid = regexp_replace(t.id, '^\s+|\s+$', '', 'g')),
st AS (SELECT avg(age) AS ma, stddev_pop(age) AS sa, avg(ta) AS mta, stddev_pop(ta) AS sta,
              avg(tt) AS mtt, stddev_pop(tt) AS stt,
              list_sort(list_distinct(list(g))) AS vg, list_sort(list_distinct(list(sm))) AS vs,
              list_sort(list_distinct(list(dv))) AS vd
       FROM x)
SELECT id,
       [(age - ma) / CASE WHEN sa = 0 THEN 1 ELSE sa END,
        (ta - mta) / CASE WHEN sta = 0 THEN 1 ELSE sta END,
        (tt - mtt) / CASE WHEN stt = 0 THEN 1 ELSE stt END]
       || list_transform(vg, lambda v: CASE WHEN g = v THEN 1.0 ELSE 0.0 END)
       || list_transform(vs, lambda v: CASE WHEN sm = v THEN 1.0 ELSE 0.0 END)
       || list_transform(vd, lambda v: CASE WHEN dv = v THEN 1.0 ELSE 0.0 END) AS features,
       country_destination
FROM x, st
