SELECT user_id, last_action = 'inserted' AS is_new, user_name, user_login
FROM ({{dim_users}})
WHERE last_action <> 'unchanged'
