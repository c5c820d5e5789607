SELECT sale_date, store_sk, count(*) AS transactions, coalesce(sum(quantity), 0)::BIGINT AS units_sold,
       coalesce(round(sum(quantity * unit_price::DECIMAL(18, 6)), 2), 0)::DOUBLE AS total_sales
FROM fact_merge_updates GROUP BY ALL
