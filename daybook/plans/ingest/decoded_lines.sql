-- A blob prints as ASCII with \xNN for other bytes, and in latin-1 a byte's value is its code point.
SELECT source_name, file_name, modified_at, line_no,
       line_no = min(line_no) OVER (PARTITION BY file_name, modified_at) AS is_header,
       rtrim(coalesce(array_to_string(
           [if(starts_with(piece, '\x'), chr(try_cast('0x' || piece[3:] AS INT)), piece)
            FOR piece IN regexp_extract_all(content::VARCHAR, '\\x..|[^\\]+')], ''), ''), chr(13) || chr(10)) AS text
FROM landing_lines JOIN discover_source_files USING (file_name, modified_at)
