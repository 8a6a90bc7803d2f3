SELECT restaurant_id, restaurant_name, product_id, product_name, product_price, active_from
FROM ({{dim_products}})
JOIN (SELECT _id AS restaurant_id, arg_max_null(name, update_ts) AS restaurant_name FROM restaurant_docs GROUP BY _id)
  USING (restaurant_id)
WHERE active_to = '2099-12-31'
