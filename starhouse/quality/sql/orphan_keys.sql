WITH orphans (dimension, natural_key, sale_date, amount) AS (
    SELECT 'customer', customer_id, sale_date, amount FROM exact_sales ANTI JOIN silver_customers USING (customer_id)
    UNION ALL
    SELECT 'product', product_id, sale_date, amount FROM exact_sales ANTI JOIN silver_products USING (product_id)
    UNION ALL
    SELECT 'store', store_id, sale_date, amount FROM exact_sales ANTI JOIN silver_stores USING (store_id)
)
SELECT dimension, natural_key, count(*) AS sale_count, round(sum(amount), 2)::DOUBLE AS total_sales,
       min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
FROM orphans GROUP BY ALL
