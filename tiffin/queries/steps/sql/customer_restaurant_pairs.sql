SELECT DISTINCT user_id, restaurant_id FROM ({{flat_order_versions}})
