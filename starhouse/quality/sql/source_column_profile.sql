SELECT table_name, column_name, count(*) FILTER (has_row) AS row_count,
       count(*) FILTER (has_row AND cell IS NULL) AS null_count,
       count(*) FILTER (trim(cell, ' ') = '') AS blank_count,
       count(*) FILTER (trim(cell, ' ') <> '' AND (cell LIKE ' %' OR cell LIKE '% ')) AS padded_count,
       count(DISTINCT cell) AS distinct_count, max(length(cell)) AS max_length
FROM source_cells GROUP BY ALL
