WITH versions AS ({{dim_products}})
SELECT event_id, line_no, order_key, restaurant_id, product_id, total_sum,
       CASE WHEN active_from IS NOT NULL THEN 'bound' WHEN listed THEN 'delisted' ELSE 'unknown' END AS outcome,
       active_from AS product_from, product_name, product_price AS current_price
FROM ({{matched_lines}})
LEFT JOIN (SELECT * FROM versions WHERE active_to = '2099-12-31') USING (restaurant_id, product_id)
LEFT JOIN (SELECT DISTINCT restaurant_id, product_id, true AS listed FROM versions) USING (restaurant_id, product_id)
