-- Every row of the store master, trimmed.
SELECT trim(store_id, ' ') AS store_id, trim(store_name, ' ') AS store_name,
       trim(city, ' ') AS city, trim(state, ' ') AS state
FROM raw_stores
