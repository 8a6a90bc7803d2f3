SELECT month, tier, floor_applied, count(*) AS orders, sum(payout)::DECIMAL(19,4) AS payout_sum
FROM ({{rated_orders}})
GROUP BY ALL
