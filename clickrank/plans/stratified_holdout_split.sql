-- Stratified 20% hold-out: per class floor(0.2 * n_c) users plus one for the
-- classes with the largest fractional parts (ties by label) until
-- ceil(0.2 * n) is reached; within a class the users with the smallest seeded
-- hash (first 8 hex digits of md5('42:' || id)), then id, are held out (DuckDB).
WITH u AS (SELECT id, country_destination,
                  CAST(('0x' || substr(md5('42:' || id), 1, 8)) AS BIGINT) AS h
           FROM train_users WHERE country_destination IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY country_destination ORDER BY h, id) - 1 AS rk FROM u),
c AS (SELECT country_destination, count(*) AS n_c FROM u GROUP BY 1),
q0 AS (SELECT country_destination, n_c, floor(0.2 * n_c) AS base, 0.2 * n_c - floor(0.2 * n_c) AS frac FROM c),
q AS (SELECT *, row_number() OVER (ORDER BY frac DESC, country_destination) AS pos,
             ceil(0.2 * sum(n_c) OVER ()) AS target, sum(base) OVER () AS base_total FROM q0),
qq AS (SELECT country_destination, base + CASE WHEN pos <= target - base_total THEN 1 ELSE 0 END AS quota FROM q)
SELECT id, country_destination, CASE WHEN rk < quota THEN 'holdout' ELSE 'train' END AS split
FROM r JOIN qq USING (country_destination)
