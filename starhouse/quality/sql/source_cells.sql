-- One row per text cell of the four sources, and one without a row per column so that none is lost.
WITH headers (table_name, names) AS (
    VALUES ('raw_customers', ['customer_id', 'customer_name', 'email', 'city', 'state', 'signup_date']),
           ('raw_products', ['product_id', 'product_name', 'category', 'price']),
           ('raw_stores', ['store_id', 'store_name', 'city', 'state']),
           ('raw_sales', ['sale_date', 'customer_id', 'product_id', 'store_id', 'quantity', 'unit_price'])
), records (table_name, texts) AS (
    SELECT 'raw_customers', [customer_id, customer_name, email, city, state, signup_date] FROM raw_customers
    UNION ALL SELECT 'raw_products', [product_id, product_name, category, price] FROM raw_products
    UNION ALL SELECT 'raw_stores', [store_id, store_name, city, state] FROM raw_stores
    UNION ALL SELECT 'raw_sales', [sale_date, customer_id, product_id, store_id, quantity, unit_price] FROM raw_sales
    UNION ALL SELECT table_name, NULL FROM headers
)
SELECT table_name, unnest(names) AS column_name, unnest(texts) AS cell, texts IS NOT NULL AS has_row
FROM headers JOIN records USING (table_name)
