WITH latest AS (
    SELECT *, list_transform(menu, lambda e: CASE WHEN e IS NULL THEN 'null' ELSE
                  rtrim(json_object('_id', e._id, 'name', e.name), '}')
                  || ',"price":' || coalesce(e.price::VARCHAR, 'null') || '}' END) AS entries
    FROM restaurant_docs
    WHERE update_ts > '1900-01-01'
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) = 1
)
SELECT _id AS object_id,
       '{"_id":' || to_json(_id) || ',"menu":' || coalesce('[' || array_to_string(entries, ',') || ']', 'null')
           || ',"name":' || coalesce(to_json(name), 'null')
           || ',"update_ts":"' || strftime(update_ts, '%Y-%m-%d %H:%M:%S') || '"}' AS object_value,
       update_ts, name, len(menu)::INT AS menu_size,
       array_to_string(list_filter(list_transform(menu, lambda e: e._id), lambda id: id IS NOT NULL),
       ',') AS product_ids,
       list_sum(list_transform(menu, lambda e: e.price))::DECIMAL(19,4) AS price_sum,
       CASE WHEN update_ts < '2024-12-10' THEN 1 ELSE 2 END AS load_run
FROM latest
