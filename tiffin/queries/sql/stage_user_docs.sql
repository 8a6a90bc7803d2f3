SELECT *, object_value ->> 'name' AS name, object_value ->> 'login' AS login,
       object_value ->> 'update_ts' AS payload_ts,
       CASE WHEN update_ts < '2024-12-10' THEN 1 ELSE 2 END AS load_run
FROM ({{user_envelopes}})
WHERE update_ts > '1900-01-01'
