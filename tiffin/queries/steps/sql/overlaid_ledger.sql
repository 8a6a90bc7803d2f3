SELECT * EXCLUDE (run) FROM (SELECT 1 AS run, *
FROM ({{last_run_ledger}}) UNION ALL SELECT 2, * FROM ({{courier_ledger}}))
QUALIFY run = max(run) OVER (PARTITION BY courier_id, settlement_year, settlement_month)
