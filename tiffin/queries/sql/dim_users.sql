SELECT n.* EXCLUDE (update_ts),
       CASE WHEN o.user_id IS NULL THEN 'inserted'
            WHEN o.user_name IS DISTINCT FROM n.user_name OR o.user_login IS DISTINCT FROM n.user_login THEN 'updated'
            ELSE 'unchanged' END AS last_action
FROM ({{latest_users}}) n
LEFT JOIN ({{as_of_last_run}} SELECT * FROM ({{latest_users}})) o ON o.user_id = n.user_id
