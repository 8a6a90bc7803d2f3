WITH RECURSIVE ranked AS MATERIALIZED (
    SELECT *, count(*) OVER (ORDER BY update_ts) AS reach
    FROM (SELECT DISTINCT _id, update_ts FROM order_docs WHERE update_ts > '1900-01-01')
), cuts (batch_no, cursor_before, cursor_after, taken) AS (
    SELECT 0, NULL::TIMESTAMP, TIMESTAMP '1900-01-01', 0::BIGINT
    UNION ALL
    SELECT batch_no + 1, cursor_after,
           coalesce(min(update_ts) FILTER (WHERE reach >= taken + 10000), max(update_ts)),
           coalesce(min(reach) FILTER (WHERE reach >= taken + 10000), max(reach))
    FROM cuts JOIN ranked ON reach > taken
    GROUP BY batch_no, cursor_after
)
SELECT batch_no, cursor_before, cursor_after, count(*) AS change_count, count(DISTINCT _id) AS order_count
FROM cuts JOIN ranked ON update_ts > cursor_before AND update_ts <= cursor_after
GROUP BY ALL
