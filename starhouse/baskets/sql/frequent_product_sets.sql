-- Lists every subset of every basket, which only small baskets allow.
WITH RECURSIVE subsets AS (
    SELECT basket, [product_id] AS products FROM basket_items
    UNION ALL
    SELECT basket, list_append(products, product_id)
    FROM subsets JOIN basket_items USING (basket) WHERE product_id > products[-1]
)
SELECT array_to_string(products, '|') AS product_ids, len(products) AS set_size, count(*) AS baskets,
       count(*) / (SELECT max(basket) FROM basket_items) AS support
FROM subsets WHERE len(products) > 1
GROUP BY products
HAVING count(*) >= 3 AND count(*) * 5000 >= (SELECT max(basket) FROM basket_items)
