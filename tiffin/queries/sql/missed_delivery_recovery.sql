WITH paid AS (
    WITH deliveries AS (
        SELECT * FROM main.deliveries
        QUALIFY coalesce(order_ts > max(order_ts) OVER (
            ORDER BY time_bucket(INTERVAL 15 MINUTE, greatest(order_ts, delivery_ts))
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING), true)
    )
    SELECT * FROM ({{courier_ledger}})
)
SELECT courier_id, settlement_year, settlement_month, paid.orders_count AS paid_orders, due.orders_count AS due_orders,
       paid.courier_reward_sum AS paid_reward, due.courier_reward_sum AS due_reward,
       (coalesce(due_reward, 0) - coalesce(paid_reward, 0))::DECIMAL(19,4) AS back_pay
FROM paid FULL JOIN ({{courier_ledger}}) due USING (courier_id, settlement_year, settlement_month)
WHERE paid_orders IS DISTINCT FROM due_orders OR paid_reward IS DISTINCT FROM due_reward
