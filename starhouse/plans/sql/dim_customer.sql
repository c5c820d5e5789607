SELECT row_number() OVER (ORDER BY customer_id) AS customer_sk, customer_id, customer_name, email, city, state,
       signup_date AS effective_date, DATE '9999-12-31' AS expiry_date, true AS is_current
FROM silver_customers
