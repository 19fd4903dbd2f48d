-- Age flag, median imputation and right-closed band (DuckDB).
WITH m AS (SELECT quantile_cont(age, 0.5) AS med FROM train_users WHERE age BETWEEN 15 AND 90 AND NOT isnan(age)),
a AS (SELECT id, CASE WHEN age BETWEEN 15 AND 90 AND NOT isnan(age) THEN age END AS kept FROM train_users),
b AS (SELECT id, coalesce(kept, (SELECT med FROM m)) AS age, CASE WHEN kept IS NULL THEN 1 ELSE 0 END AS age_missing FROM a)
SELECT id, age, age_missing,
       CASE WHEN age > 0 AND age <= 24 THEN 0 WHEN age > 24 AND age <= 29 THEN 1 WHEN age > 29 AND age <= 34 THEN 2
            WHEN age > 34 AND age <= 39 THEN 3 WHEN age > 39 AND age <= 44 THEN 4 WHEN age > 44 AND age <= 54 THEN 5
            WHEN age > 54 AND age <= 64 THEN 6 WHEN age > 64 AND age <= 100 THEN 7 END AS age_bucket
FROM b
