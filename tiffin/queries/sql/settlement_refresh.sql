SELECT n.*, CASE WHEN o.restaurant_id IS NULL THEN 'added' WHEN o IS DISTINCT FROM n THEN 'restated'
                 ELSE 'unchanged' END AS refresh_state
FROM ({{settlement_report}}) n
LEFT JOIN ({{last_run_settlement}}) o ON o.restaurant_id = n.restaurant_id AND o.settlement_date = n.settlement_date
