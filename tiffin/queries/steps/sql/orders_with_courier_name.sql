SELECT order_key, courier_id, year(order_ts)::INT AS settlement_year, month(order_ts)::INT AS settlement_month,
       name AS courier_name, rate, sum, tip_sum
FROM ({{dim_orders}}) JOIN ({{dim_couriers}}) USING (courier_id)
