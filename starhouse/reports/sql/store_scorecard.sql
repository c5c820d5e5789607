WITH stores AS (
    SELECT store_id, state, count(sale_id) AS transactions, count(DISTINCT customer_id) AS unique_customers,
           coalesce(round(sum(amount), 2), 0) AS revenue
    FROM dim_store LEFT JOIN exact_summary USING (store_id) GROUP BY ALL
)
SELECT * EXCLUDE (revenue), revenue::DOUBLE AS total_sales,
       CASE WHEN sum(revenue) OVER peers > 0 THEN revenue::DOUBLE / sum(revenue) OVER peers END AS state_share,
       rank() OVER (peers ORDER BY revenue DESC) AS state_rank
FROM stores
WINDOW peers AS (PARTITION BY state)
