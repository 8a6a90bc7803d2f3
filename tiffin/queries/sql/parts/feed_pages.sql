-- The last good response per poll and offset, with the offset of its poll's first empty page.
WITH good AS (
    SELECT *, try_cast(body AS JSON) AS j FROM api_pages
    WHERE status = 200 AND json_type(try_cast(body AS JSON)) = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY feed, poll_id, page_offset ORDER BY response_id DESC) = 1
)
SELECT *, json_array_length(j)::BIGINT AS size,
       min(page_offset) FILTER (WHERE json_array_length(j) = 0) OVER (PARTITION BY feed, poll_id) AS end_offset
FROM good
