WITH arrivals AS (
    SELECT sale_id, count(*) AS deliveries, min(received_at) AS first_received_at
    FROM typed_sales WHERE has_ids GROUP BY sale_id
)
SELECT * FROM silver_sales JOIN arrivals USING (sale_id)
