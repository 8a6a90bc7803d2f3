SELECT event_id, o.order_key, user_id, restaurant_id
FROM ({{valid_transactions}}) t
JOIN bonus_users a ON a.id = t.bonus_user_id
JOIN ({{dim_orders}}) o ON o.order_key = t.order_key AND o.user_id = a.order_user_id
