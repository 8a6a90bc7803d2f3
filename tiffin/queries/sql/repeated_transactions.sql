SELECT event_id, first_value(event_id) OVER w AS original_id, order_key, len(payments)::INT AS line_count,
       list_sum(list_transform(payments, lambda p: p.total_sum))::DECIMAL(19,4) AS repeated_sum,
       event_ts, first_value(event_ts) OVER w AS original_ts
FROM ({{valid_transactions}})
WHERE len(payments) > 0
WINDOW w AS (PARTITION BY bonus_user_id, order_key, payments ORDER BY event_id)
QUALIFY event_id > original_id
