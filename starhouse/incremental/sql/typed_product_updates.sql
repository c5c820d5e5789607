SELECT update_id, trim(product_id, ' ') AS product_id, trim(product_name, ' ') AS product_name,
       trim(category, ' ') AS category, READ_PRICE(price) AS price, changed_on
FROM product_updates
WHERE trim(product_id, ' ') <> ''
