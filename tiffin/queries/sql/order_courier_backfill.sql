SELECT order_key,
       CASE WHEN d.delivery_id IS NULL THEN 'no_delivery' WHEN o.courier_id IS NULL THEN 'unknown_courier'
            ELSE 'filled' END AS state,
       (SELECT count(DISTINCT delivery_id) FROM deliveries WHERE order_id = o.order_key) AS delivery_count,
       d.delivery_id, o.courier_id, o.rate, o.sum, o.tip_sum
FROM ({{dim_orders}}) o LEFT JOIN ({{counted_deliveries}}) d USING (order_key)
