WITH parsed AS (
    SELECT id, event_ts, try_cast(event_value AS JSON) AS j FROM bonus_outbox WHERE event_type = 'bonus_transaction'
), typed AS (
    SELECT id AS event_id, event_ts, try_cast(j ->> 'user_id' AS BIGINT) AS bonus_user_id,
           j ->> 'order_id' AS order_key,
           list_transform(json_extract(j, '$.product_payments[*]'), lambda p: struct_pack(
               product_id := CASE WHEN json_type(p, '$.product_id') = 'VARCHAR' THEN p ->> 'product_id' END,
               "count" := CASE WHEN json_type(p, '$.quantity') IN ('BIGINT', 'UBIGINT')
                               THEN try_cast(p ->> 'quantity' AS INT) END,
               price := try_cast(json_extract(p, '$.price')::VARCHAR AS DECIMAL(14,2)),
               total_sum := try_cast(json_extract(p, '$.product_cost')::VARCHAR AS DECIMAL(14,2)),
               bonus_payment := try_cast(json_extract(p, '$.bonus_payment')::VARCHAR AS DECIMAL(14,2)),
               bonus_grant := try_cast(json_extract(p, '$.bonus_grant')::VARCHAR AS DECIMAL(14,2)))) AS payments
    FROM parsed
    WHERE json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.order_id') = 'VARCHAR'
      AND json_type(j, '$.product_payments') = 'ARRAY'
)
SELECT * FROM typed
WHERE bonus_user_id IS NOT NULL AND len(list_filter(payments, lambda p:
    p.product_id IS NULL OR (p."count" + p.price + p.total_sum + p.bonus_payment + p.bonus_grant) IS NULL)) = 0
