SELECT _id AS restaurant_id, name AS restaurant_name, update_ts FROM restaurant_docs
