WITH latest AS (
    SELECT product_id, product_name, category, price FROM typed_product_updates
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_on DESC NULLS LAST, update_id DESC) = 1
)
SELECT *, 'unchanged' AS action FROM dim_product ANTI JOIN latest USING (product_id)
UNION ALL
SELECT product_sk, u.*,
       CASE WHEN d.product_name IS DISTINCT FROM u.product_name OR d.category IS DISTINCT FROM u.category
              OR d.price IS DISTINCT FROM u.price THEN 'updated' ELSE 'unchanged' END
FROM latest u JOIN dim_product d USING (product_id)
UNION ALL
SELECT (SELECT count(*) FROM dim_product) + row_number() OVER (ORDER BY product_id), *, 'inserted'
FROM latest ANTI JOIN dim_product USING (product_id)
