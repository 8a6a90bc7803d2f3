WITH polls AS (
    SELECT feed, poll_id, count(*) AS responses,
           count(*) - count(*) FILTER (WHERE status = 200 AND json_type(try_cast(body AS JSON)) = 'ARRAY')
               AS bad_responses
    FROM api_pages
    GROUP BY ALL
)
SELECT feed, poll_id, responses, bad_responses, end_offset,
       count(size) FILTER (WHERE end_offset IS NULL OR page_offset < end_offset) AS pages,
       coalesce(sum(size) FILTER (WHERE end_offset IS NULL OR page_offset < end_offset), 0)::BIGINT AS records,
       count(size) FILTER (WHERE page_offset > end_offset) AS pages_past_end,
       coalesce(list_sort(list(page_offset) FILTER (WHERE page_offset <= end_offset))
                = generate_series(0, end_offset, 50), false) AS complete
FROM polls LEFT JOIN ({{feed_pages}}) USING (feed, poll_id)
GROUP BY feed, poll_id, responses, bad_responses, end_offset
