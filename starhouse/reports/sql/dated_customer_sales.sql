SELECT * FROM exact_summary WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
