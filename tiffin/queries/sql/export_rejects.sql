SELECT line_id, collection,
       CASE WHEN regexp_full_match(coalesce(line, ''), '[ \t\r\n]*') THEN 'blank'
            WHEN NOT is_object THEN 'not_object'
            WHEN _id IS NULL THEN 'bad_id'
            WHEN update_ts IS NULL THEN 'bad_update_ts' END AS reason,
       line
FROM ({{dump_fields}})
WHERE reason IS NOT NULL
