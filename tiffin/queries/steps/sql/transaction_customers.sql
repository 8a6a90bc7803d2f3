SELECT event_id, bonus_user_id, order_user_id AS user_id
FROM ({{valid_transactions}}) JOIN bonus_users ON id = bonus_user_id
WHERE order_user_id IN (SELECT _id FROM user_docs)
