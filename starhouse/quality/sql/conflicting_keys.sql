WITH records (table_name, key_value, names, texts) AS (
    SELECT 'raw_customers', customer_id, ['customer_name', 'email', 'city', 'state', 'signup_date'],
           [customer_name, email, city, state, signup_date::TEXT]
    FROM typed_customers
    UNION ALL
    SELECT 'raw_products', product_id, ['product_name', 'category', 'price'],
           [product_name, category, if(price = 0, '0', price::TEXT)]
    FROM typed_products
    UNION ALL
    SELECT 'raw_stores', store_id, ['store_name', 'city', 'state'], [store_name, city, state] FROM typed_stores
    UNION ALL
    SELECT 'raw_sales', sale_id::TEXT, ['sale_date', 'customer_id', 'product_id', 'store_id', 'quantity', 'unit_price'],
           [sale_date::TEXT, customer_id, product_id, store_id, quantity::TEXT,
            if(unit_price = 0, '0', unit_price::TEXT)]
    FROM typed_sales WHERE has_ids
), keyed AS (
    SELECT table_name, key_value, names, count(*) AS row_count, list(DISTINCT texts) AS variants
    FROM records WHERE key_value <> '' GROUP BY ALL
)
SELECT table_name, key_value, row_count, len(variants) AS variant_count,
       array_to_string(list_filter(names, lambda name, i: list_bool_or(
           list_transform(variants, lambda texts: texts[i] IS DISTINCT FROM variants[1][i]))), ',') AS differing_columns
FROM keyed WHERE len(variants) > 1
