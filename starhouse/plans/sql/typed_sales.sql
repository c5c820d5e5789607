-- Every delivered sales row, trimmed and typed, with empty ids as null.
SELECT *, sale_id IS NOT NULL AND customer_id IS NOT NULL
          AND product_id IS NOT NULL AND store_id IS NOT NULL AS has_ids
FROM (
    SELECT sale_id, READ_DATE(sale_date) AS sale_date,
           nullif(trim(customer_id, ' '), '') AS customer_id,
           nullif(trim(product_id, ' '), '') AS product_id,
           nullif(trim(store_id, ' '), '') AS store_id,
           READ_QUANTITY(quantity) AS quantity, READ_PRICE(unit_price) AS unit_price, received_at
    FROM raw_sales
)
