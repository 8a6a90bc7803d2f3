SELECT DISTINCT md5(strlen(_id) || ':' || _id || update_ts) AS id, _id AS order_key, update_ts FROM order_docs
