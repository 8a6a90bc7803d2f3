WITH stored AS ({{typed_cursors}}),
times AS (
    SELECT 'users_last_date' AS workflow_key, update_ts AS ts FROM user_docs
    UNION ALL SELECT 'restaurants_last_date', update_ts FROM restaurant_docs
    UNION ALL SELECT 'orders_last_date', update_ts FROM order_docs
    UNION ALL SELECT 'deliveries_last_date', order_ts FROM deliveries
), starts AS (
    SELECT workflow_key, if(workflow_key = 'deliveries_last_date', coalesce(last_ts, '2022-01-01'),
                            coalesce(last_date, '1900-01-01')) AS start
    FROM unnest(['users_last_date', 'restaurants_last_date', 'orders_last_date',
    'deliveries_last_date']) k(workflow_key)
    LEFT JOIN stored USING (workflow_key)
)
SELECT s.workflow_key, NULL::BIGINT AS last_id, coalesce(max(ts), start) AS last_ts, count(ts) AS new_rows
FROM starts s LEFT JOIN times t ON t.workflow_key = s.workflow_key AND ts > start
GROUP BY s.workflow_key, start
UNION ALL
SELECT 'outbox_last_id', coalesce(max(id), (SELECT last_id FROM stored WHERE workflow_key = 'outbox_last_id'), -1),
       NULL, count(*)
FROM ({{unread_events}})
