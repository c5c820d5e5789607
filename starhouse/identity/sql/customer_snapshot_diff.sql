WITH paired AS (
    SELECT customer_id,
           CASE WHEN o.customer_id IS NULL THEN 'added' WHEN n.customer_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           CASE WHEN change_type = 'changed' THEN concat_ws(',',
               CASE WHEN o.customer_name IS DISTINCT FROM n.customer_name THEN 'customer_name' END,
               CASE WHEN o.email IS DISTINCT FROM n.email THEN 'email' END,
               CASE WHEN o.city IS DISTINCT FROM n.city THEN 'city' END,
               CASE WHEN o.state IS DISTINCT FROM n.state THEN 'state' END,
               CASE WHEN o.signup_date IS DISTINCT FROM n.signup_date THEN 'signup_date' END) END AS changed_columns,
           o.city AS old_city, o.state AS old_state, n.city AS new_city, n.state AS new_state
    FROM silver_customers o FULL JOIN silver_extract n USING (customer_id)
)
SELECT * FROM paired WHERE changed_columns IS DISTINCT FROM ''
