WITH counts AS (
    SELECT restaurant_id, order_ts::DATE AS order_date,
           count(*) FILTER (WHERE order_status = 'CLOSED') AS closed_orders,
           count(*) FILTER (WHERE order_status = 'CANCELLED') AS cancelled_orders
    FROM ({{finished_orders}})
    GROUP BY ALL
)
SELECT d.*, sum(w.closed_orders)::BIGINT AS closed_7d, sum(w.cancelled_orders)::BIGINT AS cancelled_7d,
       sum(w.cancelled_orders) / sum(w.closed_orders + w.cancelled_orders) AS cancel_rate_7d
FROM counts d JOIN counts w
  ON w.restaurant_id = d.restaurant_id AND w.order_date BETWEEN d.order_date - 6 AND d.order_date
GROUP BY ALL
