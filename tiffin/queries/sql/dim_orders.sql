SELECT order_key, order_status, user_id, restaurant_id, restaurant_from, order_ts, courier_id, rate, sum, tip_sum
FROM ({{orders_with_version}})
LEFT JOIN (SELECT * FROM ({{counted_deliveries}}) WHERE courier_id IN (SELECT _id FROM couriers)) USING (order_key)
WHERE order_status IN ('CLOSED', 'CANCELLED') AND order_ts IS NOT NULL AND restaurant_from IS NOT NULL
  AND user_id IN (SELECT _id FROM user_docs)
