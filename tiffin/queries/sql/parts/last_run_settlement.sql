{{as_of_last_run}}
SELECT * FROM ({{settlement_report}}) WHERE settlement_date < '2024-12-10'
