WITH stored AS (
    WITH restaurant_docs AS (SELECT * FROM main.restaurant_docs WHERE date_trunc('month', update_ts) <> '2024-10-01')
    SELECT * FROM ({{dim_products}})
)
SELECT restaurant_id, product_id, active_from,
       CASE WHEN o.id IS NULL THEN 'inserted' WHEN n.id IS NULL THEN 'deleted' ELSE 'redated' END AS change,
       if(n.id IS NULL, o.product_name, n.product_name) AS product_name,
       if(n.id IS NULL, o.product_price, n.product_price) AS product_price,
       o.active_to AS old_active_to, n.active_to AS new_active_to
FROM stored o FULL JOIN ({{dim_products}}) n USING (restaurant_id, product_id, active_from)
WHERE o.active_to IS DISTINCT FROM n.active_to
