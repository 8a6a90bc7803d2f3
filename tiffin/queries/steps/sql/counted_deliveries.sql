SELECT order_id AS order_key, delivery_ts, delivery_id, courier_id, rate, sum, tip_sum
FROM deliveries
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivery_ts DESC NULLS LAST, delivery_id DESC) = 1
