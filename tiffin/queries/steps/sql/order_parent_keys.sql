SELECT order_key, u.id AS user_sk, r.id AS restaurant_sk, t.id AS timestamp_sk
FROM ({{orders_with_version}}) o
LEFT JOIN ({{latest_users}}) u USING (user_id)
LEFT JOIN ({{dim_restaurants}}) r ON r.restaurant_id = o.restaurant_id AND r.active_from = o.restaurant_from
LEFT JOIN ({{dim_timestamps}}) t ON t.ts = o.order_ts
