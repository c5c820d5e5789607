SELECT grouping(store_state, category, sale_month)::BIGINT AS rollup_level, store_state, category, sale_month,
       count(*) AS transactions, sum(quantity)::BIGINT AS units_sold, round(sum(amount), 2)::DOUBLE AS total_sales,
       count(DISTINCT customer_id) AS unique_customers
FROM exact_summary
GROUP BY CUBE (store_state, category, sale_month)
HAVING count(*) > 0
