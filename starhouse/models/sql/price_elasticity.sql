WITH points AS (
    SELECT category, ln(unit_price / price) AS x, ln(quantity) AS y
    FROM silver_sales JOIN silver_products USING (product_id)
    WHERE quantity > 0 AND unit_price > 0 AND price > 0
)
SELECT category, count(*) AS sale_count,
       CASE WHEN max(x) - min(x) > 1e-14 THEN regr_slope(y, x) END AS elasticity,
       CASE WHEN max(x) - min(x) > 1e-14 THEN regr_intercept(y, x) END AS intercept
FROM points GROUP BY category
