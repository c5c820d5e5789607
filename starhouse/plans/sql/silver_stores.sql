SELECT * FROM typed_stores
WHERE store_id <> ''
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY store_name, city, state) = 1
