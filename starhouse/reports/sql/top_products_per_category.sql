WITH products AS (
    SELECT category, product_id, product_name, sum(quantity)::BIGINT AS units_sold,
           round(sum(amount), 2)::DOUBLE AS total_sales
    FROM exact_summary WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY total_sales DESC NULLS LAST, product_id) AS sales_rank,
       product_id, product_name, units_sold, total_sales
FROM products
QUALIFY sales_rank <= 10
