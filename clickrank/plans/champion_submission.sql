-- Champion's five ranked destinations per test user (DuckDB).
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
board AS (SELECT model_name, avg(CASE WHEN r <= 5 THEN 1.0 / log2(r + 1) ELSE 0.0 END) AS nd FROM e GROUP BY 1),
champ AS (SELECT model_name FROM board ORDER BY nd DESC, model_name LIMIT 1)
SELECT user_id AS id, CAST(rank AS INTEGER) AS rank, country FROM rk JOIN champ USING (model_name) WHERE split = 'test' AND rank <= 5
