{{totals_without_marts}}
UNION ALL SELECT 'settlement_report', count(*), sum(restaurant_reward_sum)::DECIMAL(19,4) FROM ({{settlement_report}})
UNION ALL SELECT 'courier_ledger', count(*), sum(courier_reward_sum)::DECIMAL(19,4) FROM ({{courier_ledger}})
