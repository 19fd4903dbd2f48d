-- Display rows of every served ranking entry (DuckDB).
WITH n AS (SELECT MAP {'AU': 'Australia', 'CA': 'Canada', 'DE': 'Germany', 'ES': 'Spain', 'FR': 'France', 'GB': 'United Kingdom',
                       'IT': 'Italy', 'NDF': 'No Destination Found', 'NL': 'Netherlands', 'PT': 'Portugal', 'US': 'United States',
                       'other': 'Other Country'} AS names),
x AS (SELECT _id, list_max([e.probability FOR e IN predictions]) AS top, unnest(range(1, len(predictions) + 1)) AS rank,
             unnest(predictions) AS e FROM prediction_log)
SELECT _id, CAST(rank AS INTEGER) AS rank, e.country AS country, coalesce(n.names[e.country], e.country) AS display_name,
       rank = 1 AS is_top_pick,
       CAST(round(CAST(e.probability * 100 AS DECIMAL(38, 12)), 1) AS DOUBLE) AS percent,
       CASE WHEN top = 0 THEN 0.0 ELSE CAST(round(CAST(e.probability / top * 100 AS DECIMAL(38, 12)), 1) AS DOUBLE) END AS relative_percent
FROM x, n
