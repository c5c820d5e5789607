WITH moments AS (
    SELECT store_id, received_at, count(*) AS delivered,
           epoch_us(received_at) - epoch_us(lag(received_at) OVER (PARTITION BY store_id ORDER BY received_at)) AS pause
    FROM typed_sales WHERE store_id IS NOT NULL GROUP BY store_id, received_at
), numbered AS (
    SELECT *, count(*) FILTER (pause > 48 * 3600e6) OVER (PARTITION BY store_id ORDER BY received_at) AS spell
    FROM moments
)
SELECT store_id, min(received_at) AS spell_start, max(received_at) AS spell_end,
       sum(delivered)::BIGINT AS delivered_rows, CASE WHEN spell > 0 THEN max(pause) // 1000000 END AS silence_seconds
FROM numbered GROUP BY store_id, spell
