WITH settings AS (
    SELECT workflow_key, layer, try_cast(workflow_settings AS JSON) AS j FROM load_cursors
)
SELECT workflow_key, layer,
       CASE WHEN json_type(j, '$.last_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(j ->> 'last_id' AS BIGINT) END AS last_id,
       CASE WHEN regexp_full_match(j ->> 'last_date', {{time_text_pattern}})
            THEN try_cast(j ->> 'last_date' AS TIMESTAMP) END AS last_date,
       CASE WHEN regexp_full_match(j ->> 'last_ts', {{time_text_pattern}})
            THEN try_cast(j ->> 'last_ts' AS TIMESTAMP) END AS last_ts
FROM settings
