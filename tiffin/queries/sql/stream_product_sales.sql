{{fact_product_sales}}
