WITH paired AS (
    SELECT d AS old, e AS new,
           CASE WHEN d.customer_id IS NULL THEN 'insert'
                WHEN effective_date > DATE '2026-09-19' THEN 'keep'
                WHEN e.customer_id IS NULL THEN 'close'
                WHEN d.city IS DISTINCT FROM e.city OR d.state IS DISTINCT FROM e.state THEN 'version'
                ELSE 'overwrite' END AS action
    FROM dim_customer d FULL JOIN silver_extract e ON d.customer_id = e.customer_id
)
SELECT old.* FROM paired WHERE action = 'keep'
UNION ALL
SELECT old.* REPLACE (new.customer_name AS customer_name, new.email AS email) FROM paired WHERE action = 'overwrite'
UNION ALL
SELECT old.* REPLACE (DATE '2026-09-19' AS expiry_date, false AS is_current)
FROM paired WHERE action IN ('close', 'version')
UNION ALL
SELECT (SELECT count(*) FROM dim_customer) + row_number() OVER (ORDER BY new.customer_id),
       new.customer_id, new.customer_name, new.email, new.city, new.state,
       CASE WHEN action = 'insert' THEN new.signup_date ELSE DATE '2026-09-19' END, DATE '9999-12-31', true
FROM paired WHERE action IN ('insert', 'version')
