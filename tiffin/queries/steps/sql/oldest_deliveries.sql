SELECT *, max(order_ts) OVER () AS next_cursor
FROM (SELECT * FROM (SELECT DISTINCT delivery_id, order_ts FROM deliveries)
     QUALIFY rank() OVER (ORDER BY order_ts) <= 10000)
