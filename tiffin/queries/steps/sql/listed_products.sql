WITH entries AS (
    SELECT _id AS restaurant_id, update_ts, unnest(menu) AS entry, generate_subscripts(menu, 1) AS place
    FROM restaurant_docs
)
SELECT restaurant_id, update_ts, entry._id AS product_id, entry.name AS product_name, entry.price AS product_price
FROM entries
WHERE entry._id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY restaurant_id, update_ts, entry._id ORDER BY place DESC) = 1
