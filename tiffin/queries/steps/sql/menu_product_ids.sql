SELECT _id AS restaurant_id, update_ts,
       array_to_string(list_filter(list_transform(menu, lambda e: e._id), lambda id: id IS NOT NULL),
       ',') AS product_ids
FROM restaurant_docs
WHERE menu IS NOT NULL
