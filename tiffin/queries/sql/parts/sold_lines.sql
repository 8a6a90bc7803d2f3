SELECT l.*, active_from AS product_from, active_to AS product_to, product_name, product_price AS menu_price
FROM ({{matched_lines}}) l JOIN ({{dim_products}}) p USING (restaurant_id, product_id)
WINDOW w AS (PARTITION BY event_id, line_no)
QUALIFY active_from = coalesce(max(active_from) FILTER (WHERE active_from <= order_ts) OVER w, min(active_from) OVER w)
