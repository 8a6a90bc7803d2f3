WITH finals AS (
    SELECT * FROM order_docs
    WHERE final_status IN ('CLOSED', 'CANCELLED')
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts) = 1
), judged AS (
    SELECT "date"::DATE AS order_date, update_ts::DATE - "date"::DATE AS delay,
           date_diff('month', "date", update_ts) AS months,
           EXISTS (SELECT 1 FROM order_docs d WHERE d._id = f._id AND d.update_ts > f.update_ts
                   AND d.final_status IS DISTINCT FROM f.final_status) AS changed
    FROM finals f
    WHERE "date" IS NOT NULL
)
SELECT order_date, count(*) AS orders, count(*) FILTER (WHERE delay > 0) AS after_day_end,
       count(*) FILTER (WHERE months >= 2) AS after_ledger_freeze, max(delay)::INT AS max_delay_days,
       count(*) FILTER (WHERE changed) AS changed_later
FROM judged
GROUP BY order_date
