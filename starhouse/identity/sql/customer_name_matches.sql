-- Two names are within one edit if they become equal by dropping the same position from one or both.
WITH people AS (
    SELECT customer_id, city, state,
           translate(customer_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name
    FROM silver_customers WHERE customer_name <> '' AND city <> '' AND state <> ''
), spelled AS (
    SELECT *, list_transform(range(length(name)), lambda i: left(name, i) || substr(name, i + 2)) AS shortened
    FROM people
)
SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b, city, state,
       (a.name <> b.name)::BIGINT AS edit_distance
FROM spelled a JOIN spelled b USING (city, state)
WHERE a.customer_id < b.customer_id
  AND CASE length(a.name) - length(b.name)
          WHEN 0 THEN list_bool_or(list_transform(list_zip(a.shortened, b.shortened), lambda two: two[1] = two[2]))
          WHEN 1 THEN list_contains(a.shortened, b.name)
          WHEN -1 THEN list_contains(b.shortened, a.name) END
