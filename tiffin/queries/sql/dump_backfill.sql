WITH dumped AS (
    SELECT *, try_cast(line AS JSON) AS j FROM ({{dump_fields}})
    WHERE is_object AND _id IS NOT NULL AND update_ts IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY collection, _id, update_ts)
), users AS (
    SELECT _id, name, login, update_ts, false AS extended FROM main.user_docs
    UNION ALL
    SELECT _id, if(json_type(j, '$.name') = 'VARCHAR', j ->> 'name', NULL),
           if(json_type(j, '$.login') = 'VARCHAR', j ->> 'login', NULL), update_ts,
           NOT list_has_all(['_id', 'name', 'login', 'update_ts'], json_keys(j))
    FROM dumped ANTI JOIN main.user_docs USING (_id, update_ts) WHERE collection = 'users'
), restaurants AS (
    SELECT _id, name, update_ts, menu, false AS extended FROM main.restaurant_docs
    UNION ALL
    SELECT _id, if(json_type(j, '$.name') = 'VARCHAR', j ->> 'name', NULL), update_ts,
           if(json_type(j, '$.menu') = 'ARRAY', list_transform(json_extract(j, '$.menu[*]'), lambda e: {
               '_id': CASE WHEN json_type(e, '$._id') = 'VARCHAR' THEN json_extract_string(e, '$._id')
                           WHEN json_keys(e, '$._id') = ['$oid'] AND json_type(e, '$._id."$oid"') = 'VARCHAR'
                               THEN json_extract_string(e, '$._id."$oid"') END,
               'name': if(json_type(e, '$.name') = 'VARCHAR', json_extract_string(e, '$.name'), NULL),
               'price': try_cast(json_extract(e, '$.price')::VARCHAR AS DECIMAL(14,2))}), NULL),
           NOT list_has_all(['_id', 'name', 'menu', 'update_ts'], json_keys(j))
    FROM dumped ANTI JOIN main.restaurant_docs USING (_id, update_ts) WHERE collection = 'restaurants'
), placed_orders AS (
    SELECT _id, date, update_ts, final_status, "user", restaurant, false AS extended FROM main.order_docs
    UNION ALL
    SELECT _id, placed, update_ts, final_status, {'id': user_id}, {'id': restaurant_id},
           NOT list_has_all(['_id', 'date', 'update_ts', 'final_status', 'user', 'restaurant'], json_keys(j))
    FROM dumped ANTI JOIN main.order_docs USING (_id, update_ts) WHERE collection = 'orders'
), frozen AS (
    SELECT * FROM ({{courier_ledger}}) WHERE make_date(settlement_year, settlement_month, 1) < '2024-12-01'
), totals AS (
    WITH user_docs AS (SELECT * EXCLUDE (extended) FROM users),
    restaurant_docs AS (SELECT * EXCLUDE (extended) FROM restaurants),
    order_docs AS (SELECT * EXCLUDE (extended) FROM placed_orders)
    SELECT * FROM ({{refresh_warehouse}}) WHERE table_name <> 'courier_ledger'
    UNION ALL
    SELECT 'courier_ledger', count(*), sum(courier_reward_sum)::DECIMAL(19,4) FROM (
        SELECT * FROM frozen
        UNION ALL
        SELECT * FROM ({{courier_ledger}}) WHERE make_date(settlement_year, settlement_month, 1) >= '2024-12-01'
    )
), latest AS (
    SELECT 'stg_users' AS staged_in, arg_max(extended, update_ts) AS extended FROM users GROUP BY _id
    UNION ALL SELECT 'stg_restaurants', arg_max(extended, update_ts) FROM restaurants GROUP BY _id
    UNION ALL SELECT 'stg_orders', arg_max(extended, update_ts) FROM placed_orders GROUP BY _id
)
SELECT *, if(table_name IN ('stg_users', 'stg_restaurants', 'stg_orders'),
             (SELECT count(*) FROM latest WHERE extended AND staged_in = table_name), NULL) AS extended_docs
FROM totals
