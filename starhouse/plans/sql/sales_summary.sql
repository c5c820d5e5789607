SELECT sale_id, sale_date, customer_id, customer_name, c.city AS customer_city, c.state AS customer_state,
       product_id, product_name, category, store_id, store_name, s.city AS store_city, s.state AS store_state,
       quantity, unit_price, sales_amount
FROM fact_sales
LEFT JOIN dim_customer c USING (customer_sk)
LEFT JOIN dim_product USING (product_sk)
LEFT JOIN dim_store s USING (store_sk)
