SELECT courier_id, settlement_year, settlement_month, o.orders_count AS frozen_orders, n.orders_count AS current_orders,
       o.courier_reward_sum AS frozen_reward, n.courier_reward_sum AS current_reward,
       (coalesce(current_reward, 0) - coalesce(frozen_reward, 0))::DECIMAL(19,4) AS reward_difference
FROM ({{last_run_ledger}}) o FULL JOIN ({{courier_ledger}}) n USING (courier_id, settlement_year, settlement_month)
WHERE make_date(settlement_year, settlement_month, 1) < '2024-12-01'
  AND (frozen_orders IS DISTINCT FROM current_orders OR frozen_reward IS DISTINCT FROM current_reward)
