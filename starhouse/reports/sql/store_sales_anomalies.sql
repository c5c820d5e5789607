WITH days AS (
    SELECT store_id, sale_date, count(*) AS transactions,
           median(count(*)) OVER (PARTITION BY store_id, dayofweek(sale_date)) AS median_transactions
    FROM sales_summary WHERE store_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY store_id, sale_date
)
SELECT *, median(abs(transactions - median_transactions))
              OVER (PARTITION BY store_id, dayofweek(sale_date)) AS median_deviation,
       CASE WHEN transactions > median_transactions THEN 'high' ELSE 'low' END AS direction
FROM days
QUALIFY abs(transactions - median_transactions) > 4 * greatest(median_deviation, 1)
