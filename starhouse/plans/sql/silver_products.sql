SELECT product_id, product_name, category, price FROM typed_products
WHERE product_id <> ''
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_name, category, price) = 1
