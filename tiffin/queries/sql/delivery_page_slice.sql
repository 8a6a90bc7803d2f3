SELECT row_number() OVER (ORDER BY delivery_id) - 1 AS position, *
FROM (SELECT DISTINCT * FROM deliveries WHERE order_ts >= '2022-01-01' AND order_ts < '2025-01-15')
ORDER BY delivery_id
LIMIT 50 OFFSET 200
