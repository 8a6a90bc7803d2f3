SELECT order_key, courier_id, month, sum, rate_avg, tier, payout, floor_applied FROM ({{rated_orders}})
