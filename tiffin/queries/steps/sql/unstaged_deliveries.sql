SELECT DISTINCT * FROM deliveries
WHERE order_ts > coalesce((SELECT last_ts FROM ({{typed_cursors}}) WHERE workflow_key = 'deliveries_last_date'),
       '2022-01-01')
