WITH steps AS (
    SELECT *, lag(state) OVER (PARTITION BY customer_id ORDER BY customer_sk) AS from_state FROM customer_versions
), flows AS (
    SELECT from_state, state AS to_state, count(*) AS moves, count(DISTINCT customer_id) AS customers,
           max(effective_date) AS last_move_date
    FROM steps WHERE from_state <> state GROUP BY ALL
)
SELECT f.from_state, f.to_state, f.moves, f.customers, f.moves - coalesce(back.moves, 0) AS net_moves, f.last_move_date
FROM flows f LEFT JOIN flows back ON f.from_state = back.to_state AND f.to_state = back.from_state
