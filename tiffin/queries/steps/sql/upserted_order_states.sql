{{latest_orders}}
