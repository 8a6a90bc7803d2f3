WITH earlier AS (
    {{sold_lines}}
), later AS (
    WITH bonus_users AS (SELECT * FROM bonus_users_later)
    SELECT * FROM ({{sold_lines}})
), moved AS (
    SELECT *, 'loaded' AS change FROM later ANTI JOIN earlier USING (event_id, line_no)
    UNION ALL
    SELECT *, 'withdrawn' FROM earlier ANTI JOIN later USING (event_id, line_no)
)
SELECT event_id, line_no, change, bonus_user_id,
       CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'reassigned' END AS account_change,
       a.order_user_id AS old_user_id, b.order_user_id AS new_user_id,
       order_key, restaurant_id, product_id, product_from, total_sum,
       if(order_status = 'CLOSED' AND order_ts < '2025-01-15',
          if(change = 'loaded', 1, -1) * (0.75 * total_sum - bonus_payment), 0)::DECIMAL(19,4) AS reward_change
FROM moved
LEFT JOIN bonus_users a ON a.id = bonus_user_id
LEFT JOIN bonus_users_later b ON b.id = bonus_user_id
