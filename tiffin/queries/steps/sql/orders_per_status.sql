SELECT restaurant_id, order_status, count(*) AS orders FROM ({{latest_orders}}) GROUP BY ALL
