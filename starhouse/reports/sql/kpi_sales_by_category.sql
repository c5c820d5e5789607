SELECT category, sum(quantity)::BIGINT AS units_sold, round(sum(amount), 2)::DOUBLE AS total_sales
FROM exact_summary GROUP BY category ORDER BY total_sales DESC NULLS LAST, category
