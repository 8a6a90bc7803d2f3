SELECT * FROM ({{feed_deliveries}}) ANTI JOIN deliveries USING (delivery_id)
