SELECT s.restaurant_id, arg_max_null(restaurant_name, restaurant_from) AS restaurant_name,
       order_ts::DATE AS settlement_date, count(DISTINCT order_key) AS orders_count,
       sum(total_sum)::DECIMAL(19,4) AS orders_total_sum,
       sum(bonus_payment)::DECIMAL(19,4) AS orders_bonus_payment_sum,
       sum(bonus_grant)::DECIMAL(19,4) AS orders_bonus_granted_sum,
       (0.25 * sum(total_sum))::DECIMAL(19,4) AS order_processing_fee,
       sum(0.75 * total_sum - bonus_payment)::DECIMAL(19,4) AS restaurant_reward_sum
FROM ({{sold_lines}}) s
JOIN ({{dim_restaurants}}) r ON r.restaurant_id = s.restaurant_id AND r.active_from = s.restaurant_from
WHERE order_status = 'CLOSED' AND order_ts < '2025-01-15'
GROUP BY ALL
