SELECT event_id, line_no, order_status, order_date, restaurant_name, total_sum FROM ({{sales_star_export}})
