WITH traced AS (
    SELECT r.*, p.sale_id AS purchase_id, p.sale_date AS bought_on, p.quantity AS bought, p.unit_price AS paid
    FROM silver_sales r
    LEFT JOIN (SELECT * FROM silver_sales WHERE quantity > 0 AND customer_id <> 'CU1') p
      ON p.customer_id = r.customer_id AND p.product_id = r.product_id AND p.sale_date <= r.sale_date
    WHERE r.quantity < 0
    QUALIFY row_number() OVER (PARTITION BY r.sale_id ORDER BY p.sale_date DESC, p.sale_id DESC) = 1
)
SELECT sale_id, customer_id, product_id, sales_amount, purchase_id, sale_date - bought_on AS days_kept,
       CASE WHEN sale_date IS NULL OR customer_id = 'CU1' THEN 'untraceable'
            WHEN purchase_id IS NULL THEN 'no_purchase'
            WHEN -sum(quantity) OVER (PARTITION BY purchase_id ORDER BY sale_date, sale_id) > bought THEN 'excess_units'
            WHEN unit_price IS NULL OR paid IS NULL THEN 'unknown_price'
            WHEN unit_price > paid THEN 'over_refunded'
            ELSE 'matched' END AS status
FROM traced
