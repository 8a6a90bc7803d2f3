SELECT md5(_id) AS id, _id AS user_id, name AS user_name, login AS user_login, update_ts
FROM user_docs
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1
