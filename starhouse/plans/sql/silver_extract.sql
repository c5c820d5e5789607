-- The later customer export, cleaned like the master.
SELECT * FROM (
    SELECT trim(customer_id, ' ') AS customer_id, trim(customer_name, ' ') AS customer_name,
           trim(email, ' ') AS email, trim(city, ' ') AS city, trim(state, ' ') AS state,
           READ_DATE(signup_date) AS signup_date
    FROM customer_extract
)
WHERE customer_id <> ''
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_name, email, city, state, signup_date) = 1
