WITH listed AS ({{listed_products}}),
times AS (
    SELECT _id, max(update_ts) FILTER (WHERE update_ts < '2024-12-10') AS old_ts, max(update_ts) AS new_ts
    FROM restaurant_docs WHERE menu IS NOT NULL GROUP BY _id
)
SELECT restaurant_id, product_id,
       CASE WHEN o.update_ts IS NULL THEN 'added' WHEN n.update_ts IS NULL THEN 'removed'
            WHEN o.product_name IS DISTINCT FROM n.product_name AND o.product_price IS DISTINCT FROM n.product_price
                 THEN 'both'
            WHEN o.product_name IS DISTINCT FROM n.product_name THEN 'renamed'
            WHEN o.product_price IS DISTINCT FROM n.product_price THEN 'repriced' END AS change,
       o.product_name AS old_name, n.product_name AS new_name, o.product_price AS old_price,
       n.product_price AS new_price
FROM (SELECT listed.* FROM listed JOIN times ON _id = restaurant_id AND update_ts = old_ts) o
FULL JOIN (SELECT listed.* FROM listed JOIN times ON _id = restaurant_id AND update_ts = new_ts) n
  USING (restaurant_id, product_id)
WHERE change IS NOT NULL
