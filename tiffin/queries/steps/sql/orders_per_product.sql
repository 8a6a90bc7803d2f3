SELECT product_id, count(DISTINCT order_key) AS orders FROM ({{bonus_payment_lines}}) GROUP BY product_id
