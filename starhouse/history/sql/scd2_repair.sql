WITH started AS (
    SELECT *, max(effective_date) OVER history AS new_start, lead(customer_sk) OVER history IS NULL AS is_last
    FROM customer_versions
    WINDOW history AS (PARTITION BY customer_id ORDER BY customer_sk)
), ended AS (
    SELECT *, CASE WHEN is_last THEN DATE '9999-12-31'
                   ELSE coalesce(lead(new_start) OVER history, expiry_date) END AS new_end
    FROM started
    WINDOW history AS (PARTITION BY customer_id ORDER BY customer_sk)
)
SELECT customer_sk, customer_id, customer_name, email, city, state,
       new_start AS effective_date, new_end AS expiry_date, is_last AS is_current,
       new_start IS DISTINCT FROM v.effective_date OR new_end <> v.expiry_date OR is_last <> v.is_current AS repaired
FROM ended v
