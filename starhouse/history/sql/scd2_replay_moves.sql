WITH states AS (
    SELECT customer_sk, customer_id, customer_name, email, city, state, effective_date, false AS is_move
    FROM dim_customer
    UNION ALL
    SELECT NULL, customer_id, customer_name, email, m.city, m.state, moved_on, true
    FROM trimmed_moves m JOIN dim_customer USING (customer_id)
    WHERE moved_on >= coalesce(effective_date, moved_on)
    QUALIFY row_number() OVER (PARTITION BY customer_id, moved_on ORDER BY move_id DESC) = 1
), kept AS (
    SELECT * FROM states
    WINDOW history AS (PARTITION BY customer_id ORDER BY is_move, effective_date)
    QUALIFY NOT is_move
         OR city IS DISTINCT FROM lag(city) OVER history OR state IS DISTINCT FROM lag(state) OVER history
)
SELECT coalesce(customer_sk, (SELECT max(customer_sk) FROM dim_customer)
                + row_number() OVER (PARTITION BY is_move ORDER BY effective_date, customer_id)) AS customer_sk,
       customer_id, customer_name, email, city, state, effective_date,
       coalesce(lead(effective_date) OVER history, DATE '9999-12-31') AS expiry_date,
       lead(is_move) OVER history IS NULL AS is_current
FROM kept
WINDOW history AS (PARTITION BY customer_id ORDER BY is_move, effective_date)
