SELECT courier_id, name AS courier_name, year(month)::INT AS settlement_year, month(month)::INT AS settlement_month,
       count(*) AS orders_count, sum(sum)::DECIMAL(19,4) AS orders_total_sum, rate_avg,
       (0.25 * sum(sum))::DECIMAL(19,4) AS order_processing_fee, sum(payout)::DECIMAL(19,4) AS courier_order_sum,
       sum(tip_sum)::DECIMAL(19,4) AS courier_tips_sum,
       (sum(payout) + 0.95 * sum(tip_sum))::DECIMAL(19,4) AS courier_reward_sum
FROM ({{rated_orders}}) JOIN ({{dim_couriers}}) USING (courier_id)
GROUP BY ALL
