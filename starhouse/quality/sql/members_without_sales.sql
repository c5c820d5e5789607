SELECT 'customer' AS dimension, customer_sk AS surrogate_key, customer_id AS natural_key, customer_name AS member_name
FROM dim_customer ANTI JOIN fact_sales USING (customer_sk)
UNION ALL
SELECT 'product', product_sk, product_id, product_name FROM dim_product ANTI JOIN fact_sales USING (product_sk)
UNION ALL
SELECT 'store', store_sk, store_id, store_name FROM dim_store ANTI JOIN fact_sales USING (store_sk)
