WITH documents AS (SELECT DISTINCT _id, update_ts, menu FROM restaurant_docs),
outcomes AS ({{bonus_event_outcomes}}),
set_aside AS (
    SELECT 'waiting_orders' AS table_name, 'not_final' AS reason, update_ts AS ts, NULL::DECIMAL(14,2) AS amount
    FROM ({{latest_orders}}) ANTI JOIN ({{finished_orders}}) USING (order_key)
    UNION ALL
    SELECT 'waiting_orders', 'unknown_courier', update_ts, NULL
    FROM ({{finished_orders}}) JOIN ({{counted_deliveries}}) USING (order_key)
    WHERE courier_id IS NOT NULL AND courier_id NOT IN (SELECT _id FROM couriers)
    UNION ALL
    SELECT 'rejected_orders', reason, update_ts, NULL FROM ({{order_rejects}})
    UNION ALL
    SELECT 'rejected_menus', 'no_menu', update_ts, NULL FROM documents WHERE menu IS NULL
    UNION ALL
    SELECT 'rejected_menus', 'no_product_id', update_ts, NULL
    FROM (SELECT update_ts, unnest(menu) AS entry FROM documents) WHERE entry._id IS NULL
    UNION ALL
    SELECT 'invalid_transactions',
           CASE WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT')
                     AND try_cast(j ->> 'user_id' AS BIGINT) IS NOT NULL AND json_type(j, '$.order_id') = 'VARCHAR'
                     AND json_type(j, '$.product_payments') = 'ARRAY' THEN 'bad_payment' ELSE 'bad_field' END,
           event_ts, NULL
    FROM (SELECT id AS event_id, event_ts, try_cast(event_value AS JSON) AS j FROM bonus_outbox)
    JOIN outcomes USING (event_id) WHERE outcome = 'invalid'
    UNION ALL
    SELECT if(outcome IN ('pending', 'other_user'), 'pending_sales', 'rejected_sales'), outcome, event_ts, total_sum
    FROM ({{bonus_payment_lines}}) ANTI JOIN ({{sold_lines}}) USING (event_id, line_no) JOIN outcomes USING (event_id)
)
SELECT table_name, reason, count(*) AS row_count, min(ts) AS oldest_ts, sum(amount)::DECIMAL(19,4) AS held_back_sum
FROM set_aside GROUP BY ALL
