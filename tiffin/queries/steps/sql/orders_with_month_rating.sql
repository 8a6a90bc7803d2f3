SELECT order_key, courier_id, rate, rate_avg FROM ({{rated_orders}})
