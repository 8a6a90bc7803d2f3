SELECT * FROM ({{dim_restaurants}})
WHERE active_to >= (
    SELECT date_trunc('second', min(update_ts))
    FROM restaurant_docs WHERE _id = restaurant_id AND update_ts >= '2024-12-10')
