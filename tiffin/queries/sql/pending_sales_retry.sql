WITH waiting AS (
    {{as_of_last_run}}
    SELECT event_id, line_no, l.order_key, l.product_id, l.total_sum,
           if(m.order_key IS NULL, 'order', 'product') AS waited_for
    FROM ({{bonus_payment_lines}}) l
    LEFT JOIN ({{matched_lines}}) m USING (event_id, line_no)
    ANTI JOIN ({{sold_lines}}) USING (event_id, line_no)
)
SELECT waiting.*, product_from IS NOT NULL AS loaded, restaurant_id, product_from
FROM waiting LEFT JOIN ({{sold_lines}}) USING (event_id, line_no)
