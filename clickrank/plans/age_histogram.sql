-- Forty equal-width bins of clipped training ages (DuckDB).
WITH v AS (SELECT least(greatest(age, 15.0), 80.0) AS x FROM train_users WHERE age IS NOT NULL AND NOT isnan(age)),
r0 AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v),
r AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
w AS (SELECT lo, hi, (hi - lo) / 40 AS w FROM r),
b AS (SELECT CAST(least(floor((x - lo) / w), 39) AS INTEGER) AS bin FROM v, w),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM (SELECT range AS bin FROM range(40)) g CROSS JOIN w LEFT JOIN c ON c.bin = g.bin
