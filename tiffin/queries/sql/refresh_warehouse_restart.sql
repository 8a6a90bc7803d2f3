WITH sold AS (
    SELECT date_trunc('month', order_ts)::DATE AS month, count(*) AS fact_rows, count(DISTINCT event_id) AS events,
           sum(total_sum)::DECIMAL(19,4) AS fact_total
    FROM ({{sold_lines}})
    GROUP BY 1
)
SELECT sold.*, count(settlement_date) AS settlement_rows, coalesce(sum(orders_count), 0)::BIGINT AS settled_orders,
       coalesce(sum(restaurant_reward_sum), 0)::DECIMAL(19,4) AS settled_reward
FROM sold LEFT JOIN ({{settlement_report}}) ON date_trunc('month', settlement_date) = month
GROUP BY ALL
