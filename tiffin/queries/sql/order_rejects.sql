WITH finished AS ({{finished_orders}})
SELECT order_key, 'no_date' AS reason, NULL::VARCHAR AS missing_id, update_ts FROM finished WHERE order_ts IS NULL
UNION ALL
SELECT order_key, if(user_id IS NULL, 'no_user', 'unknown_user'), user_id, update_ts
FROM finished WHERE NOT EXISTS (SELECT 1 FROM user_docs WHERE _id = user_id)
UNION ALL
SELECT order_key, if(restaurant_id IS NULL, 'no_restaurant', 'unknown_restaurant'), restaurant_id, update_ts
FROM finished WHERE NOT EXISTS (SELECT 1 FROM restaurant_docs WHERE _id = restaurant_id)
