WITH staged AS (
    SELECT 'dm_users_last_ts' AS workflow_key, _id AS object_id, max(update_ts) AS changed_ts
    FROM user_docs GROUP BY _id
    UNION ALL
    SELECT unnest(['dm_restaurants_last_ts', 'dm_products_last_ts']), _id, max(update_ts)
    FROM restaurant_docs GROUP BY _id
    UNION ALL
    SELECT unnest(['dm_timestamps_last_ts', 'dm_orders_last_ts']), _id, max(update_ts) FROM order_docs GROUP BY _id
    UNION ALL
    SELECT 'fct_product_sales_last_ts', id::VARCHAR, event_ts FROM ({{transaction_events}})
)
SELECT staged.* FROM staged LEFT JOIN ({{typed_cursors}}) USING (workflow_key)
WHERE last_ts IS NULL OR changed_ts > last_ts
