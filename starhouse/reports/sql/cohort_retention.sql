WITH members AS (
    SELECT customer_id, min(sale_month) AS cohort_month, count(*) OVER (PARTITION BY min(sale_month)) AS cohort_size
    FROM dated_customer_sales GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, sale_month) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
       round(sum(amount), 2)::DOUBLE AS total_sales
FROM dated_customer_sales JOIN members USING (customer_id)
GROUP BY cohort_month, sale_month, cohort_size
