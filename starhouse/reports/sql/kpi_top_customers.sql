SELECT customer_id, customer_name, round(sum(amount), 2)::DOUBLE AS total_sales
FROM exact_summary GROUP BY ALL ORDER BY total_sales DESC NULLS LAST, customer_id LIMIT 10
