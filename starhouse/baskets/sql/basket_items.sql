SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, sale_date) AS basket, product_id
FROM silver_sales WHERE sale_date IS NOT NULL AND customer_id <> 'CU1'
