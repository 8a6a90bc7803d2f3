SELECT md5(_id) AS id, _id AS courier_id, name
FROM couriers
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY polled_ts DESC, name DESC NULLS LAST) = 1
