SELECT customer_id, signup_date, count(*) AS early_sales, round(sum(amount), 2)::DOUBLE AS early_amount,
       min(sale_date) AS first_sale_date, signup_date - min(sale_date) AS days_early
FROM exact_sales JOIN silver_customers USING (customer_id)
WHERE sale_date < signup_date
GROUP BY customer_id, signup_date
