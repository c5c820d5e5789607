-- The mean is cut to whole millionths in integers, so that it is rounded only once.
SELECT count(*) AS total_transactions, sum(quantity)::BIGINT AS total_units_sold,
       round(sum(amount), 2)::DOUBLE AS total_sales,
       round(((sum(amount) * 1000000)::HUGEINT // nullif(count(amount), 0))::DECIMAL(30, 0) * 0.000001, 2)::DOUBLE
           AS average_transaction_value,
       count(DISTINCT customer_id) AS unique_customers
FROM exact_summary
