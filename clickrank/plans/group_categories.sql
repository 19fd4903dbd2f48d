-- Browser and provider groups with the example maps, fallback other (DuckDB).
SELECT id,
       CASE first_browser WHEN 'Chrome' THEN 'chrome' WHEN 'Chrome Mobile' THEN 'chrome' WHEN 'Safari' THEN 'safari'
            WHEN 'Mobile Safari' THEN 'safari' WHEN 'Firefox' THEN 'firefox' WHEN 'IE' THEN 'internet_explorer'
            WHEN 'Edge' THEN 'internet_explorer' ELSE 'other' END AS browser_group,
       CASE affiliate_provider WHEN 'direct' THEN 'direct' WHEN 'search-a' THEN 'search' WHEN 'search-b' THEN 'search'
            WHEN 'search-c' THEN 'search' WHEN 'meta-search' THEN 'search' WHEN 'social-a' THEN 'social'
            WHEN 'social-b' THEN 'social' WHEN 'partner-x' THEN 'partner' WHEN 'partner-y' THEN 'partner'
            ELSE 'other' END AS provider_group
FROM train_users
