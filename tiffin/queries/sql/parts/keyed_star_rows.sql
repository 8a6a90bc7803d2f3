-- Every row of the dimensions and the fact: its key as texts, its other published columns as JSON, and its amount.
SELECT 'dim_users' AS table_name, user_id AS key_1, '' AS key_2, '' AS key_3,
       json_array(user_name, user_login) AS content, NULL::DECIMAL(19,4) AS amount
FROM ({{latest_users}})
UNION ALL SELECT 'dim_restaurants', restaurant_id, active_from::VARCHAR, '', to_json(t), NULL
FROM ({{dim_restaurants}}) t
UNION ALL SELECT 'dim_timestamps', ts::VARCHAR, '', '', to_json(t), NULL FROM ({{dim_timestamps}}) t
UNION ALL SELECT 'dim_couriers', courier_id, '', '', to_json(t), NULL FROM ({{dim_couriers}}) t
UNION ALL SELECT 'dim_products', restaurant_id, product_id, active_from::VARCHAR, to_json(t), product_price
FROM ({{dim_products}}) t
UNION ALL SELECT 'dim_orders', order_key, '', '', to_json(t), "sum" FROM ({{dim_orders}}) t
UNION ALL SELECT 'fact_product_sales', event_id::VARCHAR, line_no::VARCHAR, '', to_json(t), total_sum
FROM ({{fact_product_sales}}) t
