SELECT courier_id, year(month)::INT AS settlement_year, month(month)::INT AS settlement_month,
       count(*) FILTER (WHERE in_gap) AS gap_orders, sum(payout)::DECIMAL(19,4) AS courier_order_sum,
       sum(payout) FILTER (WHERE NOT in_gap)::DECIMAL(19,4) AS legacy_order_sum,
       (sum(payout) + 0.95 * sum(tip_sum))::DECIMAL(19,4) AS courier_reward_sum,
       (sum(payout) FILTER (WHERE NOT in_gap) + 0.95 * sum(tip_sum))::DECIMAL(19,4) AS legacy_reward_sum,
       (175 * count(*) FILTER (WHERE in_gap))::DECIMAL(19,4) AS underpaid_sum
FROM (SELECT *, tier = 3 AND sum >= 1875 AND sum < 2187.50 AS in_gap FROM ({{rated_orders}}))
GROUP BY courier_id, month
HAVING gap_orders > 0
