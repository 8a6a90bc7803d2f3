SELECT event_ts::DATE AS event_date, count(DISTINCT event_id) AS transactions,
       sum(bonus_payment)::DECIMAL(19,4) AS bonus_spent, sum(bonus_grant)::DECIMAL(19,4) AS bonus_granted
FROM ({{bonus_payment_lines}})
GROUP BY event_date
QUALIFY event_date + 1 <= max(max(event_ts)) OVER () - INTERVAL 10 DAY
