-- Shadows the source tables with the rows that the last run saw.
WITH user_docs AS (SELECT * FROM main.user_docs WHERE update_ts < '2024-12-10'),
restaurant_docs AS (SELECT * FROM main.restaurant_docs WHERE update_ts < '2024-12-10'),
order_docs AS (SELECT * FROM main.order_docs WHERE update_ts < '2024-12-10'),
couriers AS (SELECT * FROM main.couriers WHERE polled_ts < '2024-12-10'),
deliveries AS (SELECT * FROM main.deliveries WHERE order_ts < '2024-12-10'),
bonus_outbox AS (SELECT * FROM main.bonus_outbox QUALIFY max(event_ts) OVER (ORDER BY id) < '2024-12-10')
