SELECT DISTINCT order_key, update_ts, date_trunc('month', order_ts)::DATE AS order_month,
       (date_trunc('month', update_ts) - INTERVAL 1 MONTH)::DATE AS first_open_month
FROM ({{flat_order_versions}})
WHERE order_month < first_open_month
