WITH bounds AS (
    SELECT max(last_ts) FILTER (WHERE workflow_key = 'dm_settlement_report_last_ts') AS since_ts,
           max(least(last_ts, TIMESTAMP '2025-01-15')) FILTER (WHERE layer = 'dds' AND last_ts IS NOT NULL) AS cutoff_ts
    FROM ({{typed_cursors}})
)
SELECT since_ts, cutoff_ts, count(order_key) AS due_orders,
       count(order_key) FILTER (WHERE order_ts >= cutoff_ts) AS due_after_cutoff
FROM bounds LEFT JOIN (SELECT * FROM ({{latest_orders}}) WHERE order_status = 'CLOSED' AND order_ts < '2025-01-15')
  ON order_ts >= coalesce(since_ts, '-infinity')
GROUP BY ALL
