SELECT o.*, coalesce(max(active_from) FILTER (WHERE active_from <= order_ts), min(active_from)) AS restaurant_from
FROM ({{latest_orders}}) o LEFT JOIN ({{dim_restaurants}}) r ON r.restaurant_id = o.restaurant_id
GROUP BY ALL
