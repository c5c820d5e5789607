WITH prices AS (
    SELECT product_id, price AS list_price FROM typed_products
    QUALIFY row_no = min(row_no) OVER (PARTITION BY product_id)
)
SELECT sale_id, product_id, unit_price, list_price, unit_price - list_price AS price_gap,
       CASE sign(price_gap) WHEN 0 THEN 'at_list' WHEN -1 THEN 'below_list' WHEN 1 THEN 'above_list'
            ELSE 'unknown' END AS status
FROM silver_sales LEFT JOIN prices USING (product_id)
