-- Top five of the five smallest user ids scored by boost_d6 (DuckDB).
WITH s AS (SELECT DISTINCT user_id, model_name, split, probabilities FROM model_scores),
lab AS (SELECT ['AU','CA','DE','ES','FR','GB','IT','NDF','NL','PT','US','other'] AS labels),
ex AS (SELECT s.user_id, s.model_name, s.split, u.i, s.probabilities[u.i] AS p, lab.labels[u.i] AS country
       FROM s, lab, (SELECT range AS i FROM range(1, 13)) u),
rk AS (SELECT *, row_number() OVER (PARTITION BY model_name, user_id ORDER BY p DESC, i) AS rank FROM ex),
ids AS (SELECT DISTINCT user_id FROM s WHERE model_name = 'boost_d6' ORDER BY user_id LIMIT 5)
SELECT user_id, list({'rank': CAST(rank AS INTEGER), 'country': country, 'probability': p} ORDER BY rank) AS top5
FROM rk JOIN ids USING (user_id) WHERE model_name = 'boost_d6' AND rank <= 5 GROUP BY user_id
