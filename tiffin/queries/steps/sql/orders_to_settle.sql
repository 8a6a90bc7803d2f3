SELECT * FROM ({{latest_orders}}) WHERE order_status = 'CLOSED' AND order_ts >= '2024-12-10' AND order_ts < '2025-01-15'
