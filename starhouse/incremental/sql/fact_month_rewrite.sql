WITH sides AS (
    SELECT *, false AS is_after FROM fact_sales UNION ALL SELECT *, true FROM fact_merge_updates
), facts AS (
    SELECT * EXCLUDE (is_after), bool_or(NOT is_after) AS was_there, bool_or(is_after) AS is_there,
           quantity * unit_price::DECIMAL(18, 6) AS amount
    FROM sides GROUP BY ALL
)
SELECT date_trunc('month', sale_date)::DATE AS sale_month,
       count(*) FILTER (was_there) AS rows_before, count(*) FILTER (is_there) AS rows_after,
       coalesce(round(sum(amount) FILTER (was_there), 2), 0)::DOUBLE AS sales_before,
       coalesce(round(sum(amount) FILTER (is_there), 2), 0)::DOUBLE AS sales_after,
       bool_or(was_there <> is_there) AS rewritten
FROM facts GROUP BY ALL
