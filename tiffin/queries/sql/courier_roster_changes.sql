WITH listed AS (
    SELECT _id, polled_ts, max(name) AS name, true AS present FROM couriers GROUP BY ALL
), grid AS (
    SELECT _id, polled_ts, name, present IS NOT NULL AS here, lag(present) OVER w IS NOT NULL AS was_here,
           lag(name) OVER w AS old_name, count(present) OVER w AS listings
    FROM (SELECT DISTINCT _id FROM couriers) CROSS JOIN (SELECT DISTINCT polled_ts FROM couriers)
    LEFT JOIN listed USING (_id, polled_ts)
    WINDOW w AS (PARTITION BY _id ORDER BY polled_ts)
)
SELECT _id AS courier_id, polled_ts,
       CASE WHEN here AND listings = 1 THEN 'joined' WHEN here AND NOT was_here THEN 'returned'
            WHEN was_here AND NOT here THEN 'left' WHEN name IS DISTINCT FROM old_name THEN 'renamed' END AS change,
       old_name, name AS new_name
FROM grid
WHERE change IS NOT NULL
