-- Gap to the previous event of the same user (DuckDB).
WITH e AS (SELECT regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS user_id, "timestamp" AS ts, seq
           FROM sessions WHERE user_id IS NOT NULL)
SELECT seq, user_id,
       date_diff('microsecond', lag(ts) OVER (PARTITION BY user_id ORDER BY ts ASC NULLS LAST, seq), ts) / 1e6 AS gap_seconds
FROM e
