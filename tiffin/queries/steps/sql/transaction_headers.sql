SELECT id AS event_id, bonus_user_id, order_key, len(payments)::INT AS payments
FROM ({{transaction_events}}) LEFT JOIN ({{valid_transactions}}) ON event_id = id
