SELECT event_id, line_no, order_key, restaurant_id, product_id, product_from,
       "count", price, total_sum, bonus_payment, bonus_grant
FROM ({{sold_lines}})
