WITH counted AS ({{counted_deliveries}})
SELECT order_key,
       CASE WHEN d.delivery_id IS NULL THEN 'no_delivery' WHEN k.delivery_id IS NULL THEN 'unknown_courier'
            ELSE 'filled' END AS delivery_state,
       k.courier_id, k.rate, k.sum, k.tip_sum
FROM ({{latest_orders}})
LEFT JOIN counted d USING (order_key)
LEFT JOIN (SELECT * FROM counted WHERE courier_id IN (SELECT _id FROM couriers)) k USING (order_key)
