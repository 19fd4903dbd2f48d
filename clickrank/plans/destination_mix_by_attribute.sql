-- Destinations by signup attribute, with share and lift (DuckDB).
WITH u AS (SELECT * FROM train_users WHERE country_destination IS NOT NULL),
long AS (UNPIVOT (SELECT country_destination, coalesce(gender, 'Unknown') AS gender, coalesce(signup_method, 'Unknown') AS signup_method,
                         coalesce(language, 'Unknown') AS language, coalesce(affiliate_channel, 'Unknown') AS affiliate_channel,
                         coalesce(affiliate_provider, 'Unknown') AS affiliate_provider,
                         coalesce(first_affiliate_tracked, 'Unknown') AS first_affiliate_tracked, coalesce(signup_app, 'Unknown') AS signup_app,
                         coalesce(first_device_type, 'Unknown') AS first_device_type, coalesce(first_browser, 'Unknown') AS first_browser FROM u)
         ON COLUMNS(* EXCLUDE country_destination) INTO NAME attribute VALUE value),
c AS (SELECT attribute, CASE value WHEN '-unknown-' THEN 'Unknown' ELSE value END AS v, country_destination, count(*) AS users FROM long GROUP BY ALL),
o AS (SELECT country_destination, count(*) / (SELECT count(*) FROM u) AS overall FROM u GROUP BY ALL)
SELECT attribute, v AS value, country_destination, users, users / sum(users) OVER (PARTITION BY attribute, v) AS share,
       users / sum(users) OVER (PARTITION BY attribute, v) / overall AS lift
FROM c JOIN o USING (country_destination)
