SELECT event_id, t.order_key,
       CASE WHEN t.order_key IS NULL THEN 'invalid'
            WHEN a.id IS NULL THEN 'unknown_account'
            WHEN NOT EXISTS (SELECT 1 FROM user_docs WHERE _id = a.order_user_id) THEN 'unknown_user'
            WHEN o.order_key IS NULL THEN 'pending'
            WHEN o.user_id <> a.order_user_id THEN 'other_user'
            WHEN coalesce(sold, 0) < payments THEN 'unknown_product' ELSE 'loaded' END AS outcome,
       payments AS line_count, coalesce(sold, 0)::INT AS loaded_lines
FROM ({{transaction_headers}}) t
LEFT JOIN bonus_users a ON a.id = t.bonus_user_id
LEFT JOIN ({{dim_orders}}) o ON o.order_key = t.order_key
LEFT JOIN (SELECT event_id, count(*) AS sold FROM ({{sold_lines}}) GROUP BY event_id) USING (event_id)
