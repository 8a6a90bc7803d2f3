WITH spending AS (
    SELECT id AS bonus_user_id, coalesce(sum(total_sum), 0)::DECIMAL(19,4) AS spent_sum
    FROM bonus_users LEFT JOIN ({{bonus_payment_lines}}) ON bonus_user_id = id
    GROUP BY id
)
SELECT bonus_user_id, spent_sum, r.id AS rank_id, r.name AS rank_name, r.bonus_percent,
       ((SELECT min(min_payment) FROM bonus_ranks WHERE min_payment > spent_sum) - spent_sum)::DECIMAL(19,4)
           AS to_next_rank
FROM spending LEFT JOIN bonus_ranks r ON r.min_payment <= spent_sum
QUALIFY row_number() OVER (PARTITION BY bonus_user_id ORDER BY r.min_payment DESC, r.id) = 1
