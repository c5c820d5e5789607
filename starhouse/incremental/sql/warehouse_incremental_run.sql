WITH stored AS (
    SELECT sale_id, customer_id, customer_sk AS stored_sk FROM fact_sales JOIN dim_customer USING (customer_sk)
), merged AS (
    SELECT * FROM fact_sales ANTI JOIN latest_sales_updates USING (sale_id)
    UNION ALL
    SELECT sale_id, sale_date, coalesce(stored_sk, customer_sk), product_sk, store_sk, quantity, unit_price, sales_amount
    FROM latest_sales_updates
    LEFT JOIN stored USING (sale_id, customer_id)
    LEFT JOIN (SELECT * FROM scd2_apply WHERE is_current) USING (customer_id)
    LEFT JOIN dim_product_upsert USING (product_id)
    LEFT JOIN dim_store USING (store_id)
    WHERE NOT is_void
)
SELECT sale_id, sale_date, customer_sk, customer_id, customer_name, c.city AS customer_city, c.state AS customer_state,
       product_id, product_name, category, store_id, store_name, s.city AS store_city, s.state AS store_state,
       quantity, unit_price, sales_amount
FROM merged
LEFT JOIN scd2_apply c USING (customer_sk)
LEFT JOIN dim_product_upsert USING (product_sk)
LEFT JOIN dim_store s USING (store_sk)
