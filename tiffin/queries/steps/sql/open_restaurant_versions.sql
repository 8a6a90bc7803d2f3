SELECT * FROM ({{dim_restaurants}}) WHERE active_to = '2099-12-31'
