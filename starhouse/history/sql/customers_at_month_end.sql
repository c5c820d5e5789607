WITH month_ends AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(effective_date)), max(effective_date), INTERVAL 1 MONTH))) AS month_end
    FROM customer_versions
), in_force AS (
    SELECT month_end, state
    FROM month_ends
    JOIN customer_versions ON coalesce(effective_date, DATE '0001-01-01') <= month_end AND month_end < expiry_date
    QUALIFY row_number() OVER (PARTITION BY month_end, customer_id ORDER BY customer_sk DESC) = 1
)
SELECT month_end, state, count(*) AS customers FROM in_force GROUP BY ALL
