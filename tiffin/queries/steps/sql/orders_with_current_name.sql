SELECT order_key, restaurant_id, restaurant_name
FROM ({{latest_orders}}) LEFT JOIN ({{open_restaurant_versions}}) USING (restaurant_id)
