SELECT *
FROM (SELECT order_ts::DATE AS order_date, count(*) AS closed_orders
      FROM ({{latest_orders}}) WHERE order_status = 'CLOSED' GROUP BY 1)
JOIN (SELECT order_ts::DATE AS order_date, count(DISTINCT delivery_id) AS deliveries FROM deliveries GROUP BY 1)
  USING (order_date)
