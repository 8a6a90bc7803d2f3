WITH in_time AS (
    SELECT d.* FROM main.deliveries d JOIN ({{latest_orders}}) o ON order_key = order_id
    WHERE greatest(d.order_ts, d.delivery_ts) < date_trunc('month', o.order_ts) + INTERVAL 2 MONTH
), deliveries AS (SELECT * FROM in_time)
SELECT * FROM ({{courier_ledger}})
