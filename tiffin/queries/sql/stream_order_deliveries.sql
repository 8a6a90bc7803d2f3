SELECT DISTINCT _id AS order_key, update_ts, final_status, restaurant.id AS restaurant_id,
       delivery_id, courier_id, delivery_ts, rate
FROM order_docs JOIN deliveries ON order_id = _id
WHERE final_status IN ('CLOSED', 'CANCELLED')
