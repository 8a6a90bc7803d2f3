WITH fed AS (
    SELECT s.restaurant_id, s.order_ts::DATE AS settlement_date,
           count(DISTINCT update_ts >= '2024-12-10')::INT AS batches,
           last(restaurant_name ORDER BY update_ts >= '2024-12-10', restaurant_from) AS last_name
    FROM ({{sold_lines}}) s
    JOIN ({{latest_orders}}) o USING (order_key)
    JOIN ({{dim_restaurants}}) r ON r.restaurant_id = s.restaurant_id AND r.active_from = s.restaurant_from
    WHERE s.order_status = 'CLOSED'
    GROUP BY ALL
)
SELECT m.* REPLACE (last_name AS restaurant_name), batches
FROM ({{settlement_report}}) m JOIN fed USING (restaurant_id, settlement_date)
