SELECT 1 AS run_no, * FROM (
    SELECT * FROM ({{as_of_last_run}} SELECT * FROM ({{totals_without_marts}}))
    UNION ALL
    SELECT 'settlement_report', count(*), sum(restaurant_reward_sum)::DECIMAL(19,4) FROM ({{last_run_settlement}})
    UNION ALL
    SELECT 'courier_ledger', count(*), sum(courier_reward_sum)::DECIMAL(19,4) FROM ({{last_run_ledger}})
)
UNION ALL
SELECT unnest([2, 3]), * FROM (
    {{totals_without_marts}}
    UNION ALL
    SELECT 'settlement_report', count(*), sum(restaurant_reward_sum)::DECIMAL(19,4) FROM ({{settlement_report}})
    UNION ALL
    SELECT 'courier_ledger', count(*), sum(courier_reward_sum)::DECIMAL(19,4) FROM ({{courier_ledger_restate}})
)
