-- Reads each file line by line, holding text back until it has the header's number of fields.
WITH RECURSIVE body AS MATERIALIZED (
    SELECT source_name, file_name, modified_at, line_no, text, width,
           row_number() OVER in_file AS place, lead(line_no) OVER in_file IS NULL AS is_last
    FROM decoded_lines
    JOIN (SELECT file_name, modified_at, count(*) AS width FROM header_column_mapping GROUP BY ALL)
         USING (file_name, modified_at)
    WHERE NOT is_header AND text <> ''
    WINDOW in_file AS (PARTITION BY file_name, modified_at ORDER BY line_no)
), reading AS (
    SELECT source_name, file_name, modified_at, width, place, is_last, line_no AS first_line, 1::BIGINT AS line_count,
           text, string_split(text, '"' || chr(9) || '"') AS parts
    FROM body WHERE place = 1
    UNION ALL
    SELECT b.source_name, b.file_name, b.modified_at, b.width, b.place, b.is_last,
           if(len(r.parts) < r.width, r.first_line, b.line_no), if(len(r.parts) < r.width, r.line_count + 1, 1),
           if(len(r.parts) < r.width, r.text, '') || b.text,
           string_split(if(len(r.parts) < r.width, r.text, '') || b.text, '"' || chr(9) || '"')
    FROM reading r JOIN body b ON b.file_name = r.file_name AND b.modified_at = r.modified_at AND b.place = r.place + 1
)
SELECT source_name, file_name, modified_at, first_line, line_count, text,
       len(parts) <> width OR parts[1] NOT LIKE '"%' OR parts[-1] NOT LIKE '%"' AS is_bad
FROM reading WHERE len(parts) >= width OR is_last
