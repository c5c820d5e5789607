SELECT *, quantity * unit_price AS sales_amount FROM (
    SELECT update_id, sale_id, READ_DATE(sale_date) AS sale_date, trim(customer_id, ' ') AS customer_id,
           trim(product_id, ' ') AS product_id, trim(store_id, ' ') AS store_id,
           READ_QUANTITY(quantity) AS quantity, READ_PRICE(unit_price) AS unit_price, is_void IS TRUE AS is_void
    FROM sales_updates
)
WHERE sale_id IS NOT NULL AND customer_id <> '' AND product_id <> '' AND store_id <> ''
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY update_id DESC) = 1
