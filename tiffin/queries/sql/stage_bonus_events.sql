SELECT *, CASE WHEN max(event_ts) OVER (ORDER BY id) < '2024-12-10' THEN 1 ELSE 2 END AS load_run
FROM bonus_outbox
QUALIFY id >= 0
