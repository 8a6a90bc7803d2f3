WITH batch AS (
    SELECT * FROM (SELECT DISTINCT * FROM ({{encoded_orders}}))
    WHERE update_ts > coalesce(
        (SELECT last_date FROM ({{typed_cursors}}) WHERE workflow_key = 'orders_last_date'), '1900-01-01')
    QUALIFY rank() OVER (ORDER BY update_ts) <= 10000
)
SELECT _id AS object_id, arg_max(json, update_ts) AS object_value, max(update_ts) AS update_ts FROM batch GROUP BY _id
