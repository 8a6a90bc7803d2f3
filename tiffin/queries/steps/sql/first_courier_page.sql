SELECT row_number() OVER (ORDER BY courier_id) - 1 AS position, courier_id, name
FROM ({{dim_couriers}})
ORDER BY courier_id
LIMIT 50
