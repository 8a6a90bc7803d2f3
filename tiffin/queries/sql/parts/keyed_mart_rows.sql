-- The settlement and the open ledger months in the form of keyed_star_rows.
SELECT 'settlement_report' AS table_name, restaurant_id, settlement_date::VARCHAR AS key_2, '', to_json(t),
       restaurant_reward_sum
FROM ({{settlement_report}}) t
UNION ALL
SELECT 'courier_ledger', courier_id, settlement_year::VARCHAR, settlement_month::VARCHAR, to_json(t), courier_reward_sum
FROM ({{courier_ledger}}) t
WHERE make_date(settlement_year, settlement_month, 1) >= '2024-12-01'
