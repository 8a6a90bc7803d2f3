SELECT 'bonus_users' AS source_table, * FROM bonus_users
UNION ALL BY NAME
SELECT 'bonus_ranks' AS source_table, * FROM bonus_ranks
