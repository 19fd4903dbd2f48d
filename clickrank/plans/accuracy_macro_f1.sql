-- Hold-out accuracy and macro F1 per model (DuckDB).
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
cls AS (SELECT DISTINCT model_name, label AS class FROM e UNION SELECT DISTINCT model_name, prediction FROM e),
pc AS (SELECT c.model_name, c.class,
              (SELECT count(*) FROM e WHERE e.model_name = c.model_name AND e.label = c.class) AS support,
              (SELECT count(*) FROM e WHERE e.model_name = c.model_name AND e.prediction = c.class) AS predicted,
              (SELECT count(*) FROM e WHERE e.model_name = c.model_name AND e.prediction = c.class AND e.label = c.class) AS tp
       FROM cls c),
pr AS (SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
              CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS recall FROM pc),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM pr),
a AS (SELECT model_name, count(*) AS users, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy FROM e GROUP BY 1),
m AS (SELECT model_name, avg(f1) AS macro_f1 FROM f GROUP BY 1)
SELECT model_name, CAST(users AS BIGINT) AS users, accuracy, macro_f1 FROM a JOIN m USING (model_name)
