WITH products AS (
    SELECT product_id, round(sum(amount), 2) AS own
    FROM exact_summary WHERE product_id IS NOT NULL GROUP BY product_id
), ranked AS (
    SELECT *, row_number() OVER ranking AS sales_rank, sum(own) OVER ranking AS so_far, sum(own) OVER () AS total
    FROM products WHERE own > 0
    WINDOW ranking AS (ORDER BY own DESC, product_id)
)
SELECT product_id, own::DOUBLE AS total_sales, sales_rank, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN so_far - own < total * 0.80 THEN 'A' WHEN so_far - own < total * 0.95 THEN 'B' ELSE 'C' END
           AS abc_class
FROM ranked
