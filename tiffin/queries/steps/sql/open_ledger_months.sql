SELECT * FROM ({{courier_ledger}}) WHERE settlement_year * 100 + settlement_month >= 202412
