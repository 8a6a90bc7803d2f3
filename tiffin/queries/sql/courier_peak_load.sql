WITH steps AS (
    SELECT courier_id, unnest([order_ts, delivery_ts]) AS ts, unnest([1, -1]) AS step
    FROM (SELECT DISTINCT * FROM deliveries WHERE courier_id IS NOT NULL AND delivery_ts > order_ts)
), levels AS (
    SELECT *, sum(step) OVER w AS under_way, epoch_us(lead(ts) OVER w) - epoch_us(ts) AS lasts
    FROM steps
    WINDOW w AS (PARTITION BY courier_id ORDER BY ts)
)
SELECT courier_id, count(*) // 2 AS delivery_count, max(under_way)::BIGINT AS peak_load,
       first(ts ORDER BY under_way DESC, ts) AS peak_ts, sum(lasts) FILTER (WHERE under_way > 0)::BIGINT AS busy_micros
FROM levels
GROUP BY courier_id
