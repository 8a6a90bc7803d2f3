WITH done AS (
    SELECT *, delivery_ts > lag(delivery_ts) OVER (PARTITION BY courier_id ORDER BY delivery_ts) + INTERVAL 4 HOUR
        AS starts
    FROM (SELECT DISTINCT * FROM deliveries WHERE courier_id IS NOT NULL AND delivery_ts IS NOT NULL)
)
SELECT courier_id, min(delivery_ts) AS shift_start, max(delivery_ts) AS shift_end, count(*) AS delivery_count,
       sum(tip_sum)::DECIMAL(19,4) AS tips_sum, avg(rate) AS rate_avg
FROM (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY courier_id ORDER BY delivery_ts) AS shift FROM done)
GROUP BY courier_id, shift
