SELECT courier_id, year(month)::INT AS settlement_year, month(month)::INT AS settlement_month, tier,
       sum(payout)::DECIMAL(19,4) AS courier_order_sum
FROM ({{rated_orders}})
GROUP BY ALL
