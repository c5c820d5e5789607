SELECT store_state AS state, round(sum(amount), 2)::DOUBLE AS total_sales
FROM exact_summary GROUP BY store_state ORDER BY total_sales DESC NULLS LAST, state
