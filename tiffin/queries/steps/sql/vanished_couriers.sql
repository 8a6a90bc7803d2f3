SELECT * FROM ({{dim_couriers}})
WHERE courier_id IN (SELECT _id FROM couriers GROUP BY _id HAVING max(polled_ts) < '2024-12-10')
