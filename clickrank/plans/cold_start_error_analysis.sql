-- Hold-out metrics with and without logged activity, against class frequency (DuckDB).
WITH s AS (SELECT DISTINCT user_id, model_name, split, probabilities FROM model_scores),
lab AS (SELECT ['AU','CA','DE','ES','FR','GB','IT','NDF','NL','PT','US','other'] AS labels),
ex AS (SELECT s.user_id, s.model_name, s.split, u.i, s.probabilities[u.i] AS p, lab.labels[u.i] AS country
       FROM s, lab, (SELECT range AS i FROM range(1, 13)) u),
rk AS (SELECT *, row_number() OVER (PARTITION BY model_name, user_id ORDER BY p DESC, i) AS rank FROM ex),
t AS (SELECT id AS user_id, country_destination AS label FROM train_users WHERE country_destination IS NOT NULL),
e AS (SELECT rk.model_name, rk.user_id, t.label,
             max(CASE WHEN rk.rank = 1 THEN rk.country END) AS prediction,
             max(CASE WHEN rk.country = t.label THEN rk.rank END) AS r
      FROM rk JOIN t USING (user_id) WHERE rk.split = 'holdout' GROUP BY rk.model_name, rk.user_id, t.label),
f AS (SELECT label, row_number() OVER (ORDER BY n DESC, label) AS fr
      FROM (SELECT u.label, count(t.label) AS n FROM (SELECT unnest(labels) AS label FROM lab) u
            LEFT JOIN (SELECT label FROM t WHERE user_id NOT IN (SELECT user_id FROM model_scores WHERE split = 'holdout' AND user_id IS NOT NULL)) t
            ON t.label = u.label GROUP BY u.label)),
a AS (SELECT DISTINCT regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS uid FROM sessions WHERE user_id IS NOT NULL)
SELECT model_name, CAST(a.uid IS NOT NULL AS INTEGER) AS has_session, count(*) AS users,
       avg(CASE WHEN prediction = e.label THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(CASE WHEN r <= 5 THEN 1.0 / log2(r + 1) ELSE 0.0 END) AS ndcg_at_5,
       avg(CASE WHEN fr <= 5 THEN 1.0 / log2(fr + 1) ELSE 0.0 END) AS baseline_ndcg_at_5
FROM e JOIN f ON f.label = e.label LEFT JOIN a ON a.uid = regexp_replace(e.user_id, '^\s+|\s+$', '', 'g') GROUP BY ALL
