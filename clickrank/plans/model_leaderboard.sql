-- Models and the soft-vote ensemble ranked by hold-out NDCG@5 (DuckDB).
WITH s0 AS (SELECT DISTINCT user_id, model_name, split, probabilities FROM model_scores WHERE split = 'holdout'),
ok AS (SELECT user_id FROM s0 WHERE model_name IN ('boost_d6', 'boost_d7', 'forest') GROUP BY user_id HAVING count(DISTINCT model_name) = 3),
ens AS (SELECT s0.user_id, u.i, sum(s0.probabilities[u.i]) / 3.0 AS p
        FROM s0 JOIN ok USING (user_id), (SELECT range AS i FROM range(1, 13)) u
        WHERE model_name IN ('boost_d6', 'boost_d7', 'forest') GROUP BY s0.user_id, u.i),
lab AS (SELECT ['AU','CA','DE','ES','FR','GB','IT','NDF','NL','PT','US','other'] AS labels),
ex AS (SELECT s0.user_id, s0.model_name AS model, u.i, s0.probabilities[u.i] AS p FROM s0, (SELECT range AS i FROM range(1, 13)) u
       UNION ALL SELECT user_id, 'ensemble', i, p FROM ens),
rk AS (SELECT ex.*, lab.labels[ex.i] AS country, row_number() OVER (PARTITION BY model, user_id ORDER BY p DESC, i) AS rank FROM ex, lab),
t AS (SELECT id AS user_id, country_destination AS label FROM train_users WHERE country_destination IS NOT NULL),
e AS (SELECT rk.model, rk.user_id, t.label, max(CASE WHEN rank = 1 THEN country END) AS prediction,
             max(CASE WHEN country = t.label THEN rank END) AS r
      FROM rk JOIN t USING (user_id) GROUP BY rk.model, rk.user_id, t.label),
cls AS (SELECT DISTINCT model, label AS class FROM e UNION SELECT DISTINCT model, prediction FROM e),
pc AS (SELECT c.model, c.class,
              (SELECT count(*) FROM e WHERE e.model = c.model AND e.label = c.class) AS support,
              (SELECT count(*) FROM e WHERE e.model = c.model AND e.prediction = c.class) AS predicted,
              (SELECT count(*) FROM e WHERE e.model = c.model AND e.prediction = c.class AND e.label = c.class) AS tp FROM cls c),
pr AS (SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS pp, CASE WHEN support > 0 THEN tp / support ELSE 0.0 END AS rr FROM pc),
f AS (SELECT model, avg(CASE WHEN pp + rr > 0 THEN 2 * pp * rr / (pp + rr) ELSE 0.0 END) AS macro_f1 FROM pr GROUP BY model),
a AS (SELECT model, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy,
             avg(CASE WHEN r <= 5 THEN 1.0 / log2(r + 1) ELSE 0.0 END) AS ndcg_at_5 FROM e GROUP BY model)
SELECT model, accuracy, macro_f1, ndcg_at_5, CAST(row_number() OVER (ORDER BY ndcg_at_5 DESC, model) AS INTEGER) AS position
FROM a JOIN f USING (model)
