WITH states AS (
    SELECT product_id, price, NULL::DATE AS effective_date FROM silver_products
    UNION ALL
    SELECT product_id, price, changed_on FROM typed_product_updates
    WHERE price IS NOT NULL AND changed_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, changed_on ORDER BY update_id DESC) = 1
), kept AS (
    SELECT * FROM states
    WINDOW history AS (PARTITION BY product_id ORDER BY effective_date NULLS FIRST)
    QUALIFY row_number() OVER history = 1 OR price IS DISTINCT FROM lag(price) OVER history
)
SELECT product_id, row_number() OVER history AS version_no, price, effective_date,
       coalesce(lead(effective_date) OVER history, DATE '9999-12-31') AS expiry_date,
       lead(product_id) OVER history IS NULL AS is_current
FROM kept
WINDOW history AS (PARTITION BY product_id ORDER BY effective_date NULLS FIRST)
