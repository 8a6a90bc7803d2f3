WITH stored AS (
    SELECT coalesce(max(last_ts), '2022-01-01') AS reached
    FROM ({{typed_cursors}}) WHERE workflow_key = 'deliveries_last_date'
)
SELECT * FROM ({{feed_deliveries}})
WHERE order_ts >= (SELECT reached FROM stored)
  AND delivery_id NOT IN (SELECT delivery_id FROM deliveries WHERE order_ts <= (SELECT reached FROM stored))
