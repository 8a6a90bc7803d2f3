WITH totals AS (
    SELECT restaurant_id, date_trunc('month', order_ts)::DATE AS month, product_id,
           arg_max_null(product_name, product_from) AS product_name, sum(total_sum)::DECIMAL(19,4) AS revenue,
           sum("count")::BIGINT AS units, count(DISTINCT order_key) AS orders
    FROM ({{sold_lines}})
    WHERE order_status = 'CLOSED'
    GROUP BY ALL
)
SELECT restaurant_id, month,
       row_number() OVER (PARTITION BY restaurant_id, month ORDER BY revenue DESC, product_id)::INT AS position,
       product_id, product_name, revenue, units, orders
FROM totals
QUALIFY "position" <= 5
