WITH RECURSIVE accounts AS (
    SELECT DISTINCT trim(customer_id, ' ') AS customer_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email
    FROM (SELECT customer_id, email FROM raw_customers UNION ALL SELECT customer_id, email FROM customer_extract)
    WHERE trim(customer_id, ' ') <> ''
), reachable AS (
    SELECT customer_id, customer_id AS other FROM accounts
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reachable r
    JOIN accounts a ON a.customer_id = r.other AND contains(a.email, '@')
    JOIN accounts b ON a.email = b.email
)
SELECT customer_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size
FROM reachable GROUP BY customer_id
