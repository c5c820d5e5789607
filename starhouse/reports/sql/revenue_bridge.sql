WITH products AS (
    SELECT product_id, sale_month, sum(quantity) FILTER (amount IS NOT NULL) AS units, sum(amount) AS amount
    FROM exact_summary WHERE sale_date IS NOT NULL GROUP BY ALL
), earlier AS (
    SELECT product_id, (sale_month + INTERVAL 1 YEAR)::DATE AS sale_month, units AS prior_units, amount AS prior_amount
    FROM products
), compared AS (
    SELECT *, coalesce(amount, 0) - coalesce(prior_amount, 0) AS change,
           CASE WHEN product_id IS NOT NULL AND units > 0 AND prior_units > 0 THEN
               ((prior_amount * 1000000)::HUGEINT * (units - prior_units) // (prior_units * 10000))::DECIMAL(32, 0) * 0.01
           END AS volume
    FROM products FULL JOIN earlier USING (product_id, sale_month)
)
SELECT category, sale_month, coalesce(round(sum(prior_amount), 2), 0)::DOUBLE AS prior_year_sales,
       coalesce(sum(volume), 0)::DOUBLE AS volume_effect,
       coalesce(round(sum(change - volume), 2), 0)::DOUBLE AS price_effect,
       coalesce(round(sum(change) FILTER (volume IS NULL AND product_id IS NOT NULL), 2), 0)::DOUBLE AS range_effect,
       coalesce(round(sum(change) FILTER (product_id IS NULL), 2), 0)::DOUBLE AS unknown_product_effect,
       coalesce(round(sum(amount), 2), 0)::DOUBLE AS total_sales
FROM compared LEFT JOIN dim_product USING (product_id)
WHERE sale_month IN (SELECT sale_month FROM products INTERSECT SELECT sale_month FROM earlier)
GROUP BY ALL
