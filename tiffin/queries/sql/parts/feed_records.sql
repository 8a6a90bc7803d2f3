SELECT feed, response_id, unnest(range(size)) AS place, unnest(json_extract(j, '$[*]')) AS r
FROM ({{feed_pages}})
WHERE end_offset IS NULL OR page_offset < end_offset
