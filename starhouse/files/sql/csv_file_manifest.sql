SELECT file_name, bool_or(has_bom) AS has_bom, bool_or(folder IS NOT NULL) AS header_ok,
       count(*) FILTER (is_data) AS data_lines, count(*) FILTER (is_accepted) AS accepted_lines,
       count(*) FILTER (is_data AND NOT is_accepted) AS rejected_lines,
       min(line_no) FILTER (is_data AND NOT is_accepted) AS first_rejected_line
FROM landed_records GROUP BY file_name
