-- The first usable record of each delivery in the feed's saved pages.
WITH typed AS (
    SELECT response_id, place,
           CASE WHEN json_type(r, '$.order_id') = 'VARCHAR' THEN r ->> 'order_id' END AS order_id,
           CASE WHEN regexp_full_match(r ->> 'order_ts', {{time_text_pattern}})
                THEN try_cast(r ->> 'order_ts' AS TIMESTAMP) END AS order_ts,
           CASE WHEN json_type(r, '$.delivery_id') = 'VARCHAR' THEN r ->> 'delivery_id' END AS delivery_id,
           CASE WHEN json_type(r, '$.courier_id') = 'VARCHAR' THEN r ->> 'courier_id' END AS courier_id,
           CASE WHEN json_type(r, '$.address') = 'VARCHAR' THEN r ->> 'address' END AS address,
           CASE WHEN regexp_full_match(r ->> 'delivery_ts', {{time_text_pattern}})
                THEN try_cast(r ->> 'delivery_ts' AS TIMESTAMP) END AS delivery_ts,
           CASE WHEN json_type(r, '$.rate') IN ('BIGINT', 'UBIGINT') THEN try_cast(r ->> 'rate' AS INT) END AS rate,
           try_cast(json_extract(r, '$.sum')::VARCHAR AS DECIMAL(14,2)) AS sum,
           try_cast(json_extract(r, '$.tip_sum')::VARCHAR AS DECIMAL(14,2)) AS tip_sum
    FROM ({{feed_records}})
    WHERE feed = 'deliveries'
)
SELECT * EXCLUDE (response_id, place)
FROM typed
WHERE order_ts >= '2022-01-01' AND delivery_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY response_id, place) = 1
