SELECT * FROM typed_customers
WHERE customer_id <> ''
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY customer_name, email, city, state, signup_date) = 1
