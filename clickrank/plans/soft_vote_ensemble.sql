-- Mean of the three tree models' vectors and its argmax (DuckDB).
WITH s AS (SELECT DISTINCT user_id, model_name, split, probabilities FROM model_scores WHERE model_name IN ('boost_d6', 'boost_d7', 'forest')),
ok AS (SELECT user_id FROM s GROUP BY user_id HAVING count(DISTINCT model_name) = 3),
ex AS (SELECT s.user_id, s.split, u.i, s.probabilities[u.i] AS p FROM s JOIN ok USING (user_id), (SELECT range AS i FROM range(1, 13)) u),
m AS (SELECT user_id, min(split) AS split, i, sum(p) / 3.0 AS p FROM ex GROUP BY user_id, i),
lab AS (SELECT ['AU','CA','DE','ES','FR','GB','IT','NDF','NL','PT','US','other'] AS labels),
v AS (SELECT user_id, min(split) AS split, list(p ORDER BY i) AS probabilities,
             arg_min(i, [-p, i]) AS best FROM m GROUP BY user_id)
SELECT user_id, split, probabilities, lab.labels[best] AS prediction FROM v, lab
