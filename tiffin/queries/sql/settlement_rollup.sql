SELECT CASE WHEN restaurant_id IS NULL THEN if(month IS NULL, 'all', 'month')
            ELSE if(month IS NULL, 'restaurant', 'restaurant_month') END AS level,
       restaurant_id, month, count(*) AS restaurant_days, sum(orders_count)::BIGINT AS orders_count,
       sum(orders_total_sum)::DECIMAL(19,4) AS orders_total_sum,
       sum(order_processing_fee)::DECIMAL(19,4) AS order_processing_fee,
       sum(restaurant_reward_sum)::DECIMAL(19,4) AS restaurant_reward_sum
FROM (SELECT *, date_trunc('month', settlement_date)::DATE AS month FROM ({{settlement_report}}))
GROUP BY CUBE (restaurant_id, month)
HAVING count(*) > 0
