SELECT 'bronze' AS layer, 'customers' AS table_name, count(*) AS row_count FROM raw_customers
UNION ALL SELECT 'bronze', 'products', count(*) FROM raw_products
UNION ALL SELECT 'bronze', 'stores', count(*) FROM raw_stores
UNION ALL SELECT 'bronze', 'sales', count(*) FROM raw_sales
UNION ALL SELECT 'silver', 'customers', count(*) FROM silver_customers
UNION ALL SELECT 'silver', 'products', count(*) FROM silver_products
UNION ALL SELECT 'silver', 'stores', count(*) FROM silver_stores
UNION ALL SELECT 'silver', 'sales', count(*) FROM silver_sales
UNION ALL SELECT 'gold', 'dim_customer', count(*) FROM scd2_apply
UNION ALL SELECT 'gold', 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'gold', 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM fact_sales
