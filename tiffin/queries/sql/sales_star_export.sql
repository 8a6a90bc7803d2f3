SELECT event_id, line_no, order_key, order_status, order_ts::DATE AS order_date, s.restaurant_id, restaurant_name,
       product_name, user_name, c.name AS courier_name, "count", total_sum
FROM ({{sold_lines}}) s
JOIN ({{dim_restaurants}}) r ON r.restaurant_id = s.restaurant_id AND r.active_from = s.restaurant_from
JOIN ({{latest_users}}) USING (user_id)
LEFT JOIN ({{dim_couriers}}) c USING (courier_id)
