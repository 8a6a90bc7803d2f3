SELECT restaurant_id, date_trunc('month', order_ts)::DATE AS month, count(*) AS orders
FROM ({{latest_orders}})
WHERE order_status = 'CLOSED'
GROUP BY ALL
