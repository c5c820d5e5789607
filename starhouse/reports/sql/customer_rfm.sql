WITH customers AS (
    SELECT customer_id, max(max(sale_date)) OVER () - max(sale_date) AS recency_days,
           count(DISTINCT sale_date) AS frequency, coalesce(round(sum(amount), 2), 0)::DOUBLE AS monetary
    FROM dated_customer_sales GROUP BY customer_id
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
       1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS f_score,
       1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS m_score
FROM customers
