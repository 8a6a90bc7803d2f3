WITH changes AS (
    SELECT 'orders' AS collection, _id AS object_id, update_ts FROM order_docs
    UNION SELECT 'restaurants', _id, update_ts FROM restaurant_docs
    UNION SELECT 'users', _id, update_ts FROM user_docs
), batch AS (
    SELECT * FROM changes
    WHERE update_ts > '1900-01-01'
    QUALIFY rank() OVER (PARTITION BY collection ORDER BY update_ts) <= 10000
)
SELECT *, max(update_ts) OVER (PARTITION BY collection) AS next_cursor FROM batch
