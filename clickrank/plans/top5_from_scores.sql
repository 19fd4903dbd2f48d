-- Five most probable destinations per (model, user) (DuckDB).
WITH s AS (SELECT DISTINCT user_id, model_name, split, probabilities FROM model_scores),
lab AS (SELECT ['AU','CA','DE','ES','FR','GB','IT','NDF','NL','PT','US','other'] AS labels),
ex AS (SELECT s.user_id, s.model_name, s.split, u.i, s.probabilities[u.i] AS p, lab.labels[u.i] AS country
       FROM s, lab, (SELECT range AS i FROM range(1, 13)) u),
rk AS (SELECT *, row_number() OVER (PARTITION BY model_name, user_id ORDER BY p DESC, i) AS rank FROM ex)
SELECT model_name, user_id, CAST(rank AS INTEGER) AS rank, country, p AS probability FROM rk WHERE rank <= 5
