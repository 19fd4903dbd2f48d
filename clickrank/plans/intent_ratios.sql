-- Search, booking and messaging shares per user, messaging = message_host (DuckDB).
SELECT user_id, CAST(count(*) AS BIGINT) AS total,
       count(*) FILTER (WHERE action IN ('search_results', 'search', 'ajax_search_filter')) / count(*) AS search_ratio,
       count(*) FILTER (WHERE action_detail IN ('booking_request', 'payment_instruments', 'payment_methods', 'pending', 'reservations', 'at_checkpoint', 'apply_reservation', 'change_or_alter', 'instant_book')) / count(*) AS booking_ratio,
       count(*) FILTER (WHERE action IN ('message_host')) / count(*) AS messaging_ratio
FROM (SELECT regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS user_id, action, action_detail FROM sessions WHERE user_id IS NOT NULL)
GROUP BY user_id
