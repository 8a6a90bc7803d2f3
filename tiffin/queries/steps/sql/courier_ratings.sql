SELECT courier_id, avg(rate) AS rate_avg FROM ({{counted_deliveries}}) GROUP BY courier_id
