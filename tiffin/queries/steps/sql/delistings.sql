SELECT * EXCLUDE (id) FROM ({{dim_products}})
QUALIFY active_to <> '2099-12-31'
    AND active_to IS DISTINCT FROM lead(active_from) OVER (PARTITION BY restaurant_id, product_id ORDER BY active_from)
