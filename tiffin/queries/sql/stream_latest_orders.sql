SELECT order_key, update_ts, order_status AS final_status, order_ts, user_id, restaurant_id FROM ({{latest_orders}})
