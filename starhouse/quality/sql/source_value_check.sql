SELECT table_name, column_name, trim(cell, ' ') AS bad_value, count(*) AS row_count
FROM source_cells
WHERE trim(cell, ' ') <> ''
  AND CASE WHEN column_name IN ('signup_date', 'sale_date') THEN READ_DATE(cell) IS NULL
           WHEN column_name IN ('price', 'unit_price') THEN READ_PRICE(cell) IS NULL
           WHEN column_name = 'quantity' THEN READ_QUANTITY(cell) IS NULL END
GROUP BY ALL
