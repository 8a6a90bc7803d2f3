WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY restaurant_id, product_id) AS orders,
           count(DISTINCT order_key) OVER (PARTITION BY restaurant_id) AS baskets
    FROM (SELECT DISTINCT restaurant_id, order_key, product_id FROM ({{sold_lines}}) WHERE order_status = 'CLOSED')
)
SELECT a.restaurant_id, a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b, count(*) * a.baskets / (a.orders * b.orders) AS lift
FROM items a JOIN items b ON a.order_key = b.order_key AND a.product_id < b.product_id
GROUP BY a.restaurant_id, a.product_id, b.product_id, a.orders, b.orders, a.baskets
HAVING count(*) >= 2
