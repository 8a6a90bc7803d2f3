WITH totals AS (
    SELECT event_id, bonus_user_id, event_ts, sum(bonus_grant)::DECIMAL(19,4) AS granted,
           sum(bonus_payment)::DECIMAL(19,4) AS spent
    FROM ({{bonus_payment_lines}})
    GROUP BY ALL
)
SELECT *, sum(granted - spent) OVER (PARTITION BY bonus_user_id ORDER BY event_id)::DECIMAL(19,4) AS balance,
       spent > 0 AND balance < granted AS overdrawn
FROM totals
