WITH base AS (
    SELECT * FROM customer_versions WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_sk) = 1
), decided AS (
    SELECT customer_id,
           CASE WHEN customer_sk IS NULL THEN 'not_found'
                WHEN b.city IS NOT DISTINCT FROM m.city AND b.state IS NOT DISTINCT FROM m.state THEN 'unchanged'
                WHEN effective_date > DATE '2026-09-19' THEN 'stale'
                ELSE 'changed' END AS outcome,
           b.city AS old_city, b.state AS old_state, m.city AS new_city, m.state AS new_state
    FROM last_moves m LEFT JOIN base b USING (customer_id)
)
SELECT *, CASE WHEN outcome = 'changed' THEN (SELECT max(customer_sk) FROM customer_versions)
               + row_number() OVER (PARTITION BY outcome ORDER BY customer_id) END AS new_customer_sk
FROM decided
