-- Hold-out log loss per model (DuckDB).
WITH s AS (SELECT DISTINCT user_id, model_name, split, probabilities FROM model_scores),
lab AS (SELECT ['AU','CA','DE','ES','FR','GB','IT','NDF','NL','PT','US','other'] AS labels),
t AS (SELECT id AS user_id, country_destination AS label FROM train_users WHERE country_destination IS NOT NULL),
j AS (SELECT s.model_name, s.probabilities[list_position(lab.labels, t.label)] / list_sum(s.probabilities) AS p
      FROM s JOIN t USING (user_id), lab WHERE s.split = 'holdout')
SELECT model_name, CAST(count(*) AS BIGINT) AS users, avg(-ln(least(greatest(p, 1e-15), 1 - 1e-15))) AS log_loss FROM j GROUP BY 1
