SELECT date_trunc('hour', received_at) AS arrival_hour, count(*) AS delivered_rows,
       count(*) FILTER (received_at::DATE - sale_date > 2) AS late_rows,
       count(*) FILTER (sale_date IS NULL) AS undated_rows, max(received_at::DATE - sale_date) AS max_delay_days
FROM typed_sales GROUP BY ALL
