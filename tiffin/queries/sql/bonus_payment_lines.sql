SELECT event_id, (generate_subscripts(payments, 1) - 1)::INT AS line_no, event_ts, bonus_user_id, order_key,
       unnest(payments, recursive := true)
FROM ({{valid_transactions}})
