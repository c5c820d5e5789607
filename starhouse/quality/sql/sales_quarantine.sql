WITH kept AS (
    SELECT * EXCLUDE (sales_amount) FROM silver_sales
), dropped AS (
    SELECT * EXCLUDE (received_at, has_ids) FROM typed_sales EXCEPT ALL SELECT * FROM kept
)
SELECT d.*, CASE WHEN d.sale_id IS NULL THEN 'missing_sale_id'
                 WHEN d.customer_id IS NULL THEN 'missing_customer_id'
                 WHEN d.product_id IS NULL THEN 'missing_product_id'
                 WHEN d.store_id IS NULL THEN 'missing_store_id'
                 WHEN d IS NOT DISTINCT FROM k THEN 'repeat'
                 ELSE 'conflict' END AS reason
FROM dropped d LEFT JOIN kept k ON d.sale_id = k.sale_id
