SELECT *, true AS frozen FROM ({{last_run_ledger}}) WHERE make_date(settlement_year, settlement_month, 1) < '2024-12-01'
UNION ALL
SELECT *, false FROM ({{courier_ledger}}) WHERE make_date(settlement_year, settlement_month, 1) >= '2024-12-01'
