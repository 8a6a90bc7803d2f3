SELECT _id AS object_id, json AS object_value, update_ts, json ->> 'final_status' AS final_status,
       json ->> 'date' AS order_date, json ->> '$.user.id' AS user_id, json ->> '$.restaurant.id' AS restaurant_id,
       CASE WHEN update_ts < '2024-12-10' THEN 1 ELSE 2 END AS load_run
FROM ({{encoded_orders}})
WHERE update_ts > '1900-01-01'
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1
