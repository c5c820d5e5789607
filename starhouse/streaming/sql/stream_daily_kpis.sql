SELECT sale_date, store_state, category, count(*) AS transactions, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       coalesce(round(sum(amount), 2), 0)::DOUBLE AS total_sales
FROM exact_summary GROUP BY ALL
