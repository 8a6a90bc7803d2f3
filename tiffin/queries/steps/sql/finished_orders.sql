SELECT * FROM ({{latest_orders}}) WHERE order_status IN ('CLOSED', 'CANCELLED')
