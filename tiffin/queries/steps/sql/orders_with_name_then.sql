SELECT order_key, o.restaurant_id, restaurant_name
FROM ({{orders_with_version}}) o
LEFT JOIN ({{dim_restaurants}}) r ON r.restaurant_id = o.restaurant_id AND r.active_from = o.restaurant_from
