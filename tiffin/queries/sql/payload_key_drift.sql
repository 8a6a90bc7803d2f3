WITH objects AS (
    SELECT id, event_type, date_trunc('month', event_ts)::DATE AS month, try_cast(event_value AS JSON) AS j,
           count(*) OVER (PARTITION BY event_type, date_trunc('month', event_ts)) AS payloads
    FROM bonus_outbox
    WHERE json_type(try_cast(event_value AS JSON)) = 'OBJECT'
), members AS (
    SELECT *, json_type(j, '/' || replace(replace(payload_key, '~', '~0'), '/', '~1')) AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(j))) AS payload_key FROM objects)
)
SELECT event_type, month, payload_key,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS events, count(*) / max(payloads) AS share, min(id) AS first_id, max(id) AS last_id
FROM members
GROUP BY ALL
