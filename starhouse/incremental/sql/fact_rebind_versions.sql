SELECT f.* REPLACE (coalesce(v.customer_sk, f.customer_sk) AS customer_sk)
FROM fact_sales f
LEFT JOIN dim_customer d USING (customer_sk)
LEFT JOIN scd2_replay_moves v
  ON v.customer_id = d.customer_id AND coalesce(v.effective_date, sale_date) <= sale_date AND sale_date < v.expiry_date
