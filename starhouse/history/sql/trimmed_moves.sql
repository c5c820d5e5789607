SELECT move_id, trim(customer_id, ' ') AS customer_id, trim(city, ' ') AS city, trim(state, ' ') AS state, moved_on
FROM customer_moves
WHERE trim(customer_id, ' ') <> ''
