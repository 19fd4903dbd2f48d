-- Index of each training destination in the sorted class list (DuckDB).
WITH l AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_index
           FROM (SELECT DISTINCT country_destination AS label FROM train_users WHERE country_destination IS NOT NULL))
SELECT id, country_destination, label_index FROM train_users JOIN l ON l.label = country_destination
