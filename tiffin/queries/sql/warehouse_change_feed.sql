WITH earlier AS (
    WITH user_docs AS (SELECT * FROM main.user_docs WHERE update_ts < '2025-01-14'),
    restaurant_docs AS (SELECT * FROM main.restaurant_docs WHERE update_ts < '2025-01-14'),
    order_docs AS (SELECT * FROM main.order_docs WHERE update_ts < '2025-01-14'),
    couriers AS (SELECT * FROM main.couriers WHERE polled_ts < '2025-01-14'),
    deliveries AS (SELECT * FROM main.deliveries WHERE order_ts < '2025-01-14'),
    bonus_outbox AS (SELECT * FROM main.bonus_outbox QUALIFY max(event_ts) OVER (ORDER BY id) < '2025-01-14')
    SELECT * FROM ({{keyed_star_rows}})
    UNION ALL
    SELECT * FROM ({{keyed_mart_rows}}) WHERE table_name = 'courier_ledger' OR key_2 < '2025-01-14'
), later AS (
    SELECT * FROM ({{keyed_star_rows}}) UNION ALL SELECT * FROM ({{keyed_mart_rows}})
)
SELECT table_name, key_1, key_2, key_3,
       CASE WHEN earlier.content IS NULL THEN 'inserted' WHEN later.content IS NULL THEN 'deleted'
            ELSE 'updated' END AS change,
       earlier.amount::DECIMAL(19,4) AS old_amount, later.amount::DECIMAL(19,4) AS new_amount
FROM earlier FULL JOIN later USING (table_name, key_1, key_2, key_3)
WHERE earlier.content IS DISTINCT FROM later.content
