SELECT * FROM fact_sales
UNION ALL
SELECT sale_id, sale_date, customer_sk, product_sk, store_sk, quantity, unit_price, sales_amount
FROM latest_sales_updates
LEFT JOIN (SELECT * FROM scd2_apply WHERE is_current) USING (customer_id)
LEFT JOIN dim_product USING (product_id)
LEFT JOIN dim_store USING (store_id)
WHERE NOT is_void AND sale_id NOT IN (SELECT sale_id FROM fact_sales)
