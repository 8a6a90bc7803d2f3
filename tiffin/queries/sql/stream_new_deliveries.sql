SELECT DISTINCT * FROM deliveries
