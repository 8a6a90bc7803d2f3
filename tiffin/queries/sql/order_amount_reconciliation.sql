WITH compared AS (
    SELECT order_key, o.restaurant_id, count(DISTINCT event_id) AS events,
           sum(total_sum)::DECIMAL(19,4) AS sales_total, o.sum AS delivery_sum
    FROM ({{dim_orders}}) o LEFT JOIN ({{fact_product_sales}}) USING (order_key)
    WHERE order_status = 'CLOSED'
    GROUP BY ALL
)
SELECT order_key, restaurant_id,
       CASE WHEN coalesce(sales_total, delivery_sum) IS NULL THEN 'neither' WHEN sales_total IS NULL THEN 'no_sales'
            WHEN delivery_sum IS NULL THEN 'no_delivery_sum'
            WHEN sales_total <> delivery_sum THEN 'differs' END AS finding,
       events, sales_total, delivery_sum, (sales_total - delivery_sum)::DECIMAL(19,4) AS difference
FROM compared
WHERE finding IS NOT NULL
