SELECT row_no, nullif(product_id, '') AS product_id, nullif(product_name, '') AS product_name,
       nullif(category, '') AS category, nullif(price, '') AS price
FROM raw_products
