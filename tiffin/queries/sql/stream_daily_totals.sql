SELECT restaurant_id, order_ts::DATE AS sales_date, count(DISTINCT event_id) AS transactions,
       sum(l.total_sum)::DECIMAL(19,4) AS total_sum, sum(bonus_payment)::DECIMAL(19,4) AS bonus_payment_sum,
       sum(0.75 * l.total_sum - bonus_payment)::DECIMAL(19,4) AS reward_sum
FROM ({{bonus_payment_lines}}) l JOIN ({{latest_orders}}) USING (order_key)
WHERE order_status = 'CLOSED' AND restaurant_id IS NOT NULL AND event_ts < order_ts::DATE + 1
  AND order_ts::DATE + 1 <= (SELECT max(event_ts) FROM bonus_outbox)
GROUP BY ALL
