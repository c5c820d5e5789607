SELECT sale_id, sale_date, s.customer_id, customer_sk, city, state, sales_amount
FROM silver_sales s
LEFT JOIN customer_versions v
  ON s.customer_id = v.customer_id AND coalesce(effective_date, sale_date) <= sale_date AND sale_date < expiry_date
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY customer_sk DESC) = 1
