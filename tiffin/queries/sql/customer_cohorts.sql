WITH placed AS (
    SELECT user_id, order_ts, date_trunc('month', min(order_ts) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM ({{latest_orders}})
    WHERE order_status = 'CLOSED' AND order_ts IS NOT NULL AND user_id IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, order_ts)::INT AS months_since,
       count(DISTINCT user_id) AS active_users, count(*) AS orders, cohort_size, active_users / cohort_size AS retention
FROM placed JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size
FROM placed GROUP BY 1) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
