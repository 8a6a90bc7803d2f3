SELECT _id AS object_id,
       json_object('_id', _id, 'login', login, 'name', name,
                   'update_ts', strftime(update_ts, '%Y-%m-%d %H:%M:%S'))::VARCHAR AS object_value,
       update_ts
FROM user_docs
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1
