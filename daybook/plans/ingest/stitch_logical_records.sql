SELECT source_name, file_name, modified_at,
       row_number() OVER (PARTITION BY file_name, modified_at ORDER BY first_line) AS record_no, first_line, line_count,
       [if(field IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '#N/A', '#N/A N/A', '#NA',
                     '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, field)
        FOR field IN string_split(text[2:-2], '"' || chr(9) || '"')] AS fields
FROM sequential_records ANTI JOIN ingest_file_rejects USING (file_name, modified_at)
