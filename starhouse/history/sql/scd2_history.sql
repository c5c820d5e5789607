SELECT * EXCLUDE (email), row_number() OVER (PARTITION BY customer_id ORDER BY customer_sk) AS version_no
FROM scd2_apply SEMI JOIN trimmed_moves USING (customer_id)
ORDER BY customer_id, customer_sk
