SELECT coalesce(o.order_key, n.order_key) AS order_key,
       CASE WHEN o.order_key IS NULL THEN 'added' WHEN n.order_key IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.order_status AS old_status, n.order_status AS new_status, o.order_ts AS old_order_ts,
       n.order_ts AS new_order_ts,
       o.courier_id AS old_courier_id, n.courier_id AS new_courier_id
FROM ({{as_of_last_run}} SELECT * FROM ({{dim_orders}})) o FULL JOIN ({{dim_orders}}) n ON o.order_key = n.order_key
WHERE o IS DISTINCT FROM n
  AND coalesce(o.order_key, n.order_key) IN (SELECT _id FROM order_docs WHERE update_ts < '2024-12-10')
