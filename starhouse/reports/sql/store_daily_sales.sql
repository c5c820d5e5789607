WITH calendar AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM silver_sales
), days AS (
    SELECT store_id, sale_date, count(sale_id) AS transactions, coalesce(sum(amount), 0) AS amount
    FROM (SELECT store_id, sale_date FROM dim_store, calendar)
    LEFT JOIN exact_sales USING (store_id, sale_date)
    GROUP BY ALL
)
SELECT store_id, sale_date, transactions, round(amount, 2)::DOUBLE AS total_sales,
       round(sum(amount) OVER (by_day ROWS 6 PRECEDING), 2)::DOUBLE AS sales_7_days,
       round(sum(amount) OVER by_day, 2)::DOUBLE AS running_sales
FROM days
WINDOW by_day AS (PARTITION BY store_id ORDER BY sale_date)
