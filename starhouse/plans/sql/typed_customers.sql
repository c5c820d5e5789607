-- Every row of the customer master, trimmed and typed.
SELECT trim(customer_id, ' ') AS customer_id, trim(customer_name, ' ') AS customer_name,
       trim(email, ' ') AS email, trim(city, ' ') AS city, trim(state, ' ') AS state,
       READ_DATE(signup_date) AS signup_date
FROM raw_customers
