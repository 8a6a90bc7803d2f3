SELECT r ->> '_id' AS courier_id, CASE WHEN json_type(r, '$.name') = 'VARCHAR' THEN r ->> 'name' END AS name
FROM ({{feed_records}})
WHERE feed = 'couriers' AND json_type(r, '$._id') = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY courier_id ORDER BY response_id DESC, place DESC) = 1
