-- Every landed line without its line end and byte order mark, and its fields if it is well formed.
WITH bare AS (
    SELECT file_name, line_no, line_no = 1 AND starts_with(line_text, chr(65279)) AS has_bom,
           regexp_replace(if(has_bom, substr(line_text, 2), line_text), '\r$', '') AS content
    FROM landing_lines
)
SELECT *, CASE WHEN regexp_full_match(content || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN list_transform(
              regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
              lambda field: nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), ''))
          END AS fields
FROM bare
