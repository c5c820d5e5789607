SELECT past.state AS state_then, newest.state AS state_now, count(*) AS transactions,
       count(DISTINCT customer_id) AS customers, round(sum(amount), 2)::DOUBLE AS total_sales
FROM sales_as_of_version past
JOIN exact_sales USING (sale_id, customer_id)
LEFT JOIN latest_customer_version newest USING (customer_id)
GROUP BY ALL
