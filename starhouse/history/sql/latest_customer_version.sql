SELECT *, count(*) OVER (PARTITION BY customer_id) AS version_count
FROM customer_versions
QUALIFY customer_sk = max(customer_sk) OVER (PARTITION BY customer_id)
