WITH moved AS (
    SELECT customer_id, customer_name, email, m.city, m.state
    FROM dim_customer d JOIN last_moves m USING (customer_id)
    WHERE (d.city IS DISTINCT FROM m.city OR d.state IS DISTINCT FROM m.state)
      AND (effective_date IS NULL OR effective_date <= DATE '2026-09-19')
)
SELECT * FROM dim_customer ANTI JOIN moved USING (customer_id)
UNION ALL
SELECT * REPLACE (DATE '2026-09-19' AS expiry_date, false AS is_current)
FROM dim_customer SEMI JOIN moved USING (customer_id)
UNION ALL
SELECT (SELECT max(customer_sk) FROM dim_customer) + row_number() OVER (ORDER BY customer_id), *,
       DATE '2026-09-19', DATE '9999-12-31', true
FROM moved
