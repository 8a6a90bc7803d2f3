-- Each paid order with the mean rating of its courier's month and the terms of that tier.
WITH rated AS (
    SELECT *, date_trunc('month', order_ts)::DATE AS month,
           avg(rate) OVER (PARTITION BY courier_id, date_trunc('month', order_ts)) AS rate_avg
    FROM ({{dim_orders}})
    WHERE courier_id IS NOT NULL
), tiers (tier, low, high, share, minimum) AS (
    VALUES (1, '-inf'::DOUBLE, 4.0, 0.05, 100), (2, 4.0, 4.5, 0.07, 150),
           (3, 4.5, 4.9, 0.08, 175), (4, 4.9, 'inf'::DOUBLE, 0.10, 200)
)
SELECT rated.*, tier, sum * share < minimum AS floor_applied,
       CASE sum * share < minimum WHEN true THEN minimum WHEN false THEN sum * share END::DECIMAL(19,4) AS payout
FROM rated LEFT JOIN tiers ON low <= rate_avg AND rate_avg < high
