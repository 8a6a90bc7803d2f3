SELECT * FROM ({{as_of_last_run}} SELECT *
FROM ({{closed_orders_per_month}})) WHERE month IS NULL OR month < '2024-12-01'
UNION ALL
SELECT * FROM ({{closed_orders_per_month}}) WHERE month >= '2024-12-01'
