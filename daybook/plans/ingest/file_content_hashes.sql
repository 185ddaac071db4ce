WITH hashed AS (
    SELECT file_name, modified_at, sum(octet_length(content))::BIGINT AS size_bytes,
           sha256(unhex(string_agg(hex(content), '' ORDER BY line_no))) AS sha256
    FROM landing_lines GROUP BY file_name, modified_at
)
SELECT *, first(file_name) OVER copies AS first_file_name, row_number() OVER copies > 1 AS is_repeat
FROM hashed WINDOW copies AS (PARTITION BY sha256 ORDER BY modified_at, file_name)
