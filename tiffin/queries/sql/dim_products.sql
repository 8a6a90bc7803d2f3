WITH seconds AS (
    SELECT _id AS restaurant_id, date_trunc('second', update_ts) AS ts, max(update_ts) AS update_ts
    FROM restaurant_docs
    WHERE menu IS NOT NULL
    GROUP BY 1, 2
), menus AS (
    SELECT *, row_number() OVER w AS menu_no, lead(ts, 1, TIMESTAMP '2099-12-31') OVER w AS next_ts
    FROM seconds
    WINDOW w AS (PARTITION BY restaurant_id ORDER BY ts)
), islands AS (
    SELECT *, menu_no - row_number() OVER (
               PARTITION BY restaurant_id, product_id, product_name, product_price ORDER BY menu_no) AS island
    FROM menus JOIN ({{listed_products}}) USING (restaurant_id, update_ts)
)
SELECT md5(strlen(restaurant_id) || ':' || restaurant_id || strlen(product_id) || ':' || product_id || min(ts)) AS id,
       restaurant_id, product_id, product_name, product_price, min(ts) AS active_from, arg_max(next_ts, ts) AS active_to
FROM islands
GROUP BY restaurant_id, product_id, product_name, product_price, island
