WITH split AS (
    SELECT *, string_split(text[2:-2], '"' || chr(9) || '"') AS headers
    FROM decoded_lines WHERE is_header AND text LIKE '"%' AND text LIKE '%"'
), headers AS (
    SELECT source_name, file_name, modified_at,
           generate_subscripts(headers, 1)::INT AS header_position, unnest(headers) AS raw_header
    FROM split
), told_apart AS (
    SELECT *, concat_ws('.', raw_header, nullif(row_number() OVER repeats - 1, 0)) AS unique_header
    FROM headers WINDOW repeats AS (PARTITION BY file_name, modified_at, raw_header ORDER BY header_position)
)
SELECT h.*, coalesce(d.column_name, unique_header) AS column_name, d.column_name IS NOT NULL AS is_declared
FROM told_apart h LEFT JOIN declared_headers d ON d.source_name = h.source_name AND d.header = unique_header
