SELECT line_id, update_ts, update_ts::VARCHAR AS time_text FROM ({{dump_fields}})
