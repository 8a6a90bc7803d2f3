SELECT _id AS order_key, update_ts, date_trunc('second', placed) AS order_ts, final_status, user_id, restaurant_id,
       (placed::VARCHAR || final_status || user_id || restaurant_id) IS NOT NULL AS complete
FROM ({{dump_fields}})
WHERE collection = 'orders' AND NOT regexp_matches(line, '[\r\n]') AND _id IS NOT NULL AND update_ts IS NOT NULL
