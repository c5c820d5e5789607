WITH RECURSIVE links AS (
    SELECT *, weight / sum(weight) OVER (PARTITION BY giver) AS share
    FROM (SELECT product_a AS giver, product_b AS taker, pair_baskets AS weight FROM product_pairs
          UNION ALL SELECT product_b, product_a, pair_baskets FROM product_pairs)
), scores AS (
    SELECT 0 AS step, giver AS product_id, count(*) OVER () AS products, count(*) AS neighbours,
           1 / count(*) OVER () AS score
    FROM links GROUP BY giver
    UNION ALL
    SELECT step + 1, taker, products, count(*), 0.15 / products + 0.85 * sum(score * share)
    FROM scores JOIN links ON product_id = giver WHERE step < 20 GROUP BY step, taker, products
)
SELECT product_id, neighbours, score FROM scores WHERE step = 20
