WITH strangers AS (
    SELECT customer_id, count(*) AS fact_rows
    FROM silver_sales ANTI JOIN dim_customer USING (customer_id) GROUP BY customer_id
)
SELECT (SELECT count(*) FROM dim_customer) + row_number() OVER (ORDER BY customer_id) AS customer_sk,
       customer_id, customer_name, email, city, state, signup_date AS effective_date,
       e.customer_id IS NULL AS is_placeholder, fact_rows
FROM strangers LEFT JOIN silver_extract e USING (customer_id)
