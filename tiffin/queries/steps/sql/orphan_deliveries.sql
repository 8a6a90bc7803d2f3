SELECT DISTINCT delivery_id, order_id FROM deliveries WHERE NOT EXISTS (SELECT 1 FROM order_docs WHERE _id = order_id)
