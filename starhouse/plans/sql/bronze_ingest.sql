WITH delivered AS (
    SELECT 'customers' AS table_name, [customer_id, customer_name, email, city, state, signup_date] AS texts,
           0 AS other_nulls
    FROM raw_customers
    UNION ALL SELECT 'products', [product_id, product_name, category, price], 0 FROM raw_products
    UNION ALL SELECT 'stores', [store_id, store_name, city, state], 0 FROM raw_stores
    UNION ALL SELECT 'sales', [sale_date, customer_id, product_id, store_id, quantity, unit_price],
                     (sale_id IS NULL)::INT
    FROM raw_sales
)
SELECT table_name, count(texts) AS row_count,
       coalesce(sum(len(texts) - list_count(texts) + other_nulls), 0)::BIGINT AS null_cells,
       coalesce(sum(length(array_to_string(texts, ''))), 0)::BIGINT AS text_chars
FROM (VALUES ('customers'), ('products'), ('stores'), ('sales')) AS names (table_name)
LEFT JOIN delivered USING (table_name)
GROUP BY table_name
