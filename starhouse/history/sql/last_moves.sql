SELECT * FROM trimmed_moves
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY moved_on DESC NULLS LAST, move_id DESC) = 1
