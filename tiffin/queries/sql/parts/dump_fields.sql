-- The string fields of each dump line, unwrapped, and its valid times.
WITH parsed AS (
    SELECT *, try_cast(line AS JSON) AS j FROM doc_exports
), unwrapped AS (
    SELECT *, list_transform(
        [['$._id', '$oid'], ['$.user.id', '$oid'], ['$.restaurant.id', '$oid'], ['$.update_ts', '$date'],
        ['$.date', '$date']],
        lambda f: CASE
            WHEN json_type(j, f[1]) = 'VARCHAR' THEN json_extract_string(j, f[1])
            WHEN json_keys(j, f[1]) = [f[2]] AND json_type(j, f[1] || '."' || f[2] || '"') = 'VARCHAR'
                THEN json_extract_string(j, f[1] || '."' || f[2] || '"')
        END) AS texts
    FROM parsed
)
SELECT line_id, collection, line, coalesce(json_type(j) = 'OBJECT', false) AS is_object,
       texts[1] AS _id, texts[2] AS user_id, texts[3] AS restaurant_id,
       CASE WHEN regexp_full_match(texts[4], {{time_text_pattern}})
            THEN try_cast(texts[4] AS TIMESTAMP) END AS update_ts,
       CASE WHEN regexp_full_match(texts[5], {{time_text_pattern}}) THEN try_cast(texts[5] AS TIMESTAMP) END AS placed,
       CASE WHEN json_type(j, '$.final_status') = 'VARCHAR' THEN j ->> 'final_status' END AS final_status
FROM unwrapped
