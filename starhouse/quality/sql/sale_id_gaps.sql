WITH ids AS (
    SELECT sale_id::HUGEINT AS id, lead(sale_id) OVER (ORDER BY sale_id)::HUGEINT AS next FROM raw_sales
)
SELECT (id + 1)::BIGINT AS first_missing, (next - 1)::BIGINT AS last_missing,
       try_cast(next - id - 1 AS BIGINT) AS missing_ids
FROM ids WHERE next > id + 1
