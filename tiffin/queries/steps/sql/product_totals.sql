SELECT product_id, date_trunc('month', event_ts)::DATE AS month, sum(total_sum)::DECIMAL(19,4) AS total_sum,
       sum(bonus_payment)::DECIMAL(19,4) AS bonus_payment, sum(bonus_grant)::DECIMAL(19,4) AS bonus_grant
FROM ({{bonus_payment_lines}})
GROUP BY ALL
