-- Each user's actions in event order as one document (DuckDB).
SELECT user_id, string_agg(action, ' ' ORDER BY ts ASC NULLS LAST, seq) AS document, CAST(count(*) AS BIGINT) AS terms
FROM (SELECT regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS user_id, action, "timestamp" AS ts, seq
      FROM sessions WHERE user_id IS NOT NULL AND action IS NOT NULL)
GROUP BY user_id
