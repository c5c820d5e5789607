WITH parts AS (
    SELECT 'bronze' AS part, sale_date, quantity, unit_price FROM typed_sales
    UNION ALL
    SELECT if(reason IN ('repeat', 'conflict'), 'duplicate', 'missing'), sale_date, quantity, unit_price
    FROM sales_quarantine
    UNION ALL
    SELECT 'fact', sale_date, quantity, unit_price FROM fact_sales
), entries AS (
    SELECT *, quantity * unit_price::DECIMAL(18, 6) AS amount FROM parts
)
SELECT date_trunc('month', sale_date)::DATE AS sale_month,
       count(*) FILTER (part = 'bronze') AS bronze_rows, count(*) FILTER (part = 'missing') AS missing_id_rows,
       count(*) FILTER (part = 'duplicate') AS duplicate_rows, count(*) FILTER (part = 'fact') AS fact_rows,
       coalesce(round(sum(amount) FILTER (part = 'bronze'), 2), 0)::DOUBLE AS bronze_amount,
       coalesce(round(sum(amount) FILTER (part IN ('missing', 'duplicate')), 2), 0)::DOUBLE AS dropped_amount,
       coalesce(round(sum(amount) FILTER (part = 'fact'), 2), 0)::DOUBLE AS fact_amount
FROM entries GROUP BY ALL
