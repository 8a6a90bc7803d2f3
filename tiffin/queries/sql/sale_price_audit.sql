SELECT event_id, line_no, restaurant_id, product_id, price, menu_price, total_sum,
       NOT (product_from <= order_ts AND order_ts < product_to) AS off_menu,
       price IS DISTINCT FROM menu_price AS price_differs, total_sum <> "count" * price::DECIMAL(28,2) AS total_differs
FROM ({{sold_lines}})
WHERE off_menu OR price_differs OR total_differs
