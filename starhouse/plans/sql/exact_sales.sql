-- Silver sales with their amount as a decimal.
SELECT *, quantity * unit_price::DECIMAL(18, 6) AS amount FROM silver_sales
