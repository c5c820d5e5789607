WITH versions AS (
    SELECT *, lead(customer_sk) OVER history IS NULL AS is_last, lead(effective_date) OVER history AS next_start,
           max(customer_sk) FILTER (is_current) OVER (PARTITION BY customer_id) AS last_current
    FROM customer_versions
    WINDOW history AS (PARTITION BY customer_id ORDER BY customer_sk)
), checked AS (
    SELECT customer_sk, customer_id, unnest([
        CASE WHEN is_last AND last_current IS NULL THEN 'no_current' END,
        CASE WHEN is_current AND customer_sk < last_current THEN 'extra_current' END,
        CASE WHEN is_current <> (expiry_date = DATE '9999-12-31') THEN 'flag_mismatch' END,
        CASE WHEN effective_date IS NULL THEN 'missing_start' END,
        CASE WHEN expiry_date < effective_date THEN 'negative_interval' END,
        CASE WHEN expiry_date < next_start THEN 'gap' WHEN expiry_date > next_start THEN 'overlap' END
    ]) AS fault
    FROM versions
)
SELECT * FROM checked WHERE fault IS NOT NULL
