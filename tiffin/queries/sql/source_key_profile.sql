WITH uses AS (
    SELECT 'order_docs.user.id' AS link, "user".id AS v, v IN (SELECT _id FROM user_docs) AS known FROM order_docs
    UNION ALL SELECT 'order_docs.restaurant.id', restaurant.id AS v, v IN (SELECT _id
    FROM restaurant_docs) FROM order_docs
    UNION ALL SELECT 'bonus_users.order_user_id', order_user_id AS v, v IN (SELECT _id FROM user_docs) FROM bonus_users
    UNION ALL SELECT 'deliveries.order_id', order_id AS v, v IN (SELECT _id FROM order_docs) FROM deliveries
    UNION ALL SELECT 'deliveries.courier_id', courier_id AS v, v IN (SELECT _id FROM couriers) FROM deliveries
), counted AS (
    SELECT *, count(v) OVER (PARTITION BY link, v) AS n FROM uses
)
SELECT link, count(n) AS row_count, count(n) - count(v) AS null_rows, count(DISTINCT v) AS distinct_values,
       first(v ORDER BY n DESC, v) AS top_value, coalesce(max(n), 0) AS top_rows,
       count(v) FILTER (WHERE NOT known) AS dangling_rows, count(DISTINCT v) FILTER (WHERE NOT known) AS dangling_values
FROM unnest(['order_docs.user.id', 'order_docs.restaurant.id', 'bonus_users.order_user_id',
             'deliveries.order_id', 'deliveries.courier_id']) links(link)
LEFT JOIN counted USING (link)
GROUP BY link
