SELECT * FROM fact_sales ANTI JOIN latest_sales_updates USING (sale_id)
UNION ALL
SELECT sale_id, sale_date, customer_sk, product_sk, store_sk, quantity, unit_price, sales_amount
FROM latest_sales_updates
LEFT JOIN dim_customer USING (customer_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_store USING (store_id)
WHERE NOT is_void
