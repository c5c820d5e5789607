SELECT sale_id, sale_date, customer_sk, product_sk, store_sk, quantity, unit_price, sales_amount
FROM silver_sales
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_store USING (store_id)
