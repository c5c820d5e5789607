-- The sales summary with each sale's month, and its amount as a decimal.
SELECT *, date_trunc('month', sale_date)::DATE AS sale_month, quantity * unit_price::DECIMAL(18, 6) AS amount
FROM sales_summary
