WITH months AS (
    SELECT category, sale_month, coalesce(round(sum(amount), 2), 0)::DOUBLE AS total_sales,
           coalesce(round(sum(sum(amount)) OVER this_year, 2), 0)::DOUBLE AS year_to_date
    FROM exact_summary WHERE sale_date IS NOT NULL GROUP BY category, sale_month
    WINDOW this_year AS (PARTITION BY category, year(sale_month) ORDER BY sale_month)
)
SELECT t.*, m.total_sales AS prior_month_sales, y.total_sales AS prior_year_sales,
       CASE WHEN m.total_sales > 0 THEN (t.total_sales - m.total_sales) / m.total_sales END AS month_growth,
       CASE WHEN y.total_sales > 0 THEN (t.total_sales - y.total_sales) / y.total_sales END AS year_growth
FROM months t
LEFT JOIN months m ON t.category IS NOT DISTINCT FROM m.category AND m.sale_month + INTERVAL 1 MONTH = t.sale_month
LEFT JOIN months y ON t.category IS NOT DISTINCT FROM y.category AND y.sale_month + INTERVAL 1 YEAR = t.sale_month
