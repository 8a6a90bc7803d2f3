SELECT 'stg_bonus_ranks' AS table_name, count(*) AS row_count, NULL::DECIMAL(19,4) AS amount FROM bonus_ranks
UNION ALL SELECT 'stg_bonus_users', count(*), NULL FROM bonus_users
UNION ALL SELECT 'stg_bonus_events', count(*), NULL FROM bonus_outbox
UNION ALL SELECT unnest(['stg_users', 'dim_users']), count(DISTINCT _id), NULL FROM user_docs
UNION ALL SELECT 'stg_restaurants', count(DISTINCT _id), NULL FROM restaurant_docs
UNION ALL SELECT 'stg_orders', count(DISTINCT _id), NULL FROM order_docs
UNION ALL SELECT 'stg_couriers', count(DISTINCT _id), NULL FROM couriers
          WHERE polled_ts = (SELECT max(polled_ts) FROM couriers)
UNION ALL SELECT 'stg_deliveries', count(*), sum(sum)::DECIMAL(19,4) FROM (SELECT DISTINCT * FROM deliveries)
UNION ALL SELECT 'dim_restaurants', count(*), NULL FROM ({{dim_restaurants}})
UNION ALL SELECT 'dim_timestamps', count(*), NULL FROM ({{dim_timestamps}})
UNION ALL SELECT 'dim_couriers', count(*), NULL FROM ({{dim_couriers}})
UNION ALL SELECT 'dim_products', count(*), sum(product_price)::DECIMAL(19,4) FROM ({{dim_products}})
UNION ALL SELECT 'dim_orders', count(*), sum(sum)::DECIMAL(19,4) FROM ({{dim_orders}})
UNION ALL SELECT 'fact_product_sales', count(*), sum(total_sum)::DECIMAL(19,4) FROM ({{sold_lines}})
