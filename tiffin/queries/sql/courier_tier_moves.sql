WITH tiers AS (
    SELECT courier_id, make_date(settlement_year, settlement_month, 1) AS month, courier_reward_sum,
           CASE WHEN rate_avg >= 4.9 THEN 't4' WHEN rate_avg >= 4.5 THEN 't3' WHEN rate_avg >= 4 THEN 't2'
                WHEN rate_avg < 4 THEN 't1' ELSE 'unrated' END AS tier
    FROM ({{courier_ledger}})
)
SELECT n.month, coalesce(o.tier, 'absent') AS from_tier, n.tier AS to_tier, count(*) AS courier_count,
       sum(n.courier_reward_sum)::DECIMAL(19,4) AS reward_sum
FROM tiers n LEFT JOIN tiers o ON o.courier_id = n.courier_id AND o.month + INTERVAL 1 MONTH = n.month
GROUP BY ALL
