WITH visits AS (
    SELECT customer_id, sale_date AS day, min(sale_date) OVER (PARTITION BY customer_id) AS first_day
    FROM dated_customer_sales GROUP BY customer_id, sale_date
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS sale_date FROM visits
)
SELECT sale_date, count(DISTINCT customer_id) FILTER (day = sale_date) AS active_1_day,
       count(DISTINCT customer_id) FILTER (day > sale_date - 7) AS active_7_days,
       count(DISTINCT customer_id) AS active_30_days,
       count(DISTINCT customer_id) FILTER (first_day = sale_date) AS new_customers
FROM calendar LEFT JOIN visits ON day BETWEEN sale_date - 29 AND sale_date
GROUP BY sale_date
