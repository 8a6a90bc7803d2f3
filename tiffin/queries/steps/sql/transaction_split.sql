SELECT event_id, sum(l.total_sum)::DECIMAL(19,4) AS total_sum, sum(l.bonus_payment)::DECIMAL(19,4) AS bonus_payment,
       sum(0.25 * l.total_sum)::DECIMAL(19,4) AS fee, sum(0.75 * l.total_sum - l.bonus_payment)::DECIMAL(19,4) AS reward
FROM ({{bonus_payment_lines}}) l
GROUP BY event_id
