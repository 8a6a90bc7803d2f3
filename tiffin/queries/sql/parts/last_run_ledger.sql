{{as_of_last_run}}
SELECT * FROM ({{courier_ledger}})
