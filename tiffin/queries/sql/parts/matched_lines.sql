SELECT l.*, o.* EXCLUDE (order_key)
FROM ({{bonus_payment_lines}}) l
JOIN bonus_users a ON a.id = l.bonus_user_id
JOIN ({{dim_orders}}) o ON o.order_key = l.order_key AND o.user_id = a.order_user_id
