WITH seconds AS (
    SELECT _id AS restaurant_id, name AS restaurant_name, date_trunc('second', update_ts) AS active_from
    FROM restaurant_docs
    QUALIFY row_number() OVER (PARTITION BY _id, active_from ORDER BY update_ts DESC) = 1
), openings AS (
    SELECT * FROM seconds
    WINDOW w AS (PARTITION BY restaurant_id ORDER BY active_from)
    QUALIFY row_number() OVER w = 1 OR lag(restaurant_name) OVER w IS DISTINCT FROM restaurant_name
)
SELECT md5(strlen(restaurant_id) || ':' || restaurant_id || active_from) AS id, *,
       lead(active_from, 1, TIMESTAMP '2099-12-31') OVER (PARTITION BY restaurant_id ORDER BY active_from) AS active_to
FROM openings
