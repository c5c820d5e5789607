-- Every row of the product master, trimmed and typed.
SELECT row_no, trim(product_id, ' ') AS product_id, trim(product_name, ' ') AS product_name,
       trim(category, ' ') AS category, READ_PRICE(price) AS price
FROM raw_products
