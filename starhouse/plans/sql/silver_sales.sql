SELECT * EXCLUDE (received_at, has_ids), quantity * unit_price AS sales_amount FROM typed_sales
WHERE has_ids
QUALIFY row_number() OVER (
    PARTITION BY sale_id ORDER BY sale_date, customer_id, product_id, store_id, quantity, unit_price
) = 1
