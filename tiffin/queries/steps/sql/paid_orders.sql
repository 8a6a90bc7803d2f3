SELECT order_key, courier_id, settlement_year, settlement_month FROM ({{orders_with_courier_name}})
