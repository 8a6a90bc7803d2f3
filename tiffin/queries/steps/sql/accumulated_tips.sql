SELECT courier_id, count(*) AS deliveries, sum(tip_sum)::DECIMAL(19,4) AS tips_sum
FROM (SELECT DISTINCT * FROM deliveries)
GROUP BY courier_id
