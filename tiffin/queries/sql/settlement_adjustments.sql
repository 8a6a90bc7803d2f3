WITH differences AS (
    SELECT restaurant_id, settlement_date,
           coalesce(n.restaurant_reward_sum, 0) - coalesce(o.restaurant_reward_sum, 0) AS d
    FROM ({{last_run_settlement}}) o FULL JOIN ({{settlement_report}}) n USING (restaurant_id, settlement_date)
    WHERE settlement_date < '2024-12-10' AND d <> 0
)
SELECT restaurant_id, count(*) AS days_adjusted, min(settlement_date) AS first_day, max(settlement_date) AS last_day,
       sum(if(d > 0, d, 0))::DECIMAL(19,4) AS credit_sum, sum(if(d < 0, d, 0))::DECIMAL(19,4) AS debit_sum,
       sum(d)::DECIMAL(19,4) AS net_adjustment
FROM differences
GROUP BY restaurant_id
