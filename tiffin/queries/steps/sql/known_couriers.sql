SELECT * FROM ({{dim_couriers}})
WHERE courier_id IN (SELECT _id FROM couriers GROUP BY _id
     HAVING min(polled_ts) < '2024-12-10' AND max(polled_ts) >= '2024-12-10')
