SELECT _id AS order_key, update_ts, final_status AS order_status, date_trunc('second', "date") AS order_ts,
       "user".id AS user_id, restaurant.id AS restaurant_id
FROM order_docs
