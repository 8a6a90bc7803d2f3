SELECT * EXCLUDE (id) FROM ({{dim_products}})
