WITH cells AS (
    SELECT file_name, line_no, len(fields) AS width, unnest(range(1, len(fields) + 1)) AS column_no,
           unnest(fields) AS field
    FROM landed_fields WHERE content <> ''
), data_cells AS (
    SELECT *, trim(field, ' ') AS cell, coalesce(cell, '') IN ('', 'NA', 'NaN') AS is_missing
    FROM cells WHERE line_no <> 1
)
SELECT file_name, column_no, header.field AS column_name,
       CASE WHEN count(*) FILTER (NOT is_missing) = 0 THEN 'empty'
            WHEN bool_and(is_missing OR regexp_full_match(cell, '[+-]?[0-9]{1,18}')) THEN 'bigint'
            WHEN bool_and(is_missing OR regexp_full_match(cell, '[+-]?[0-9]+([.][0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(*) FILTER (NOT is_missing) AS value_count, count(*) FILTER (is_missing) AS missing_count
FROM cells header LEFT JOIN data_cells USING (file_name, width, column_no)
WHERE header.line_no = 1
GROUP BY file_name, column_no, header.field
