WITH found AS (
    SELECT file_name, modified_at, list(column_name) AS names FROM header_column_mapping GROUP BY ALL
), facts AS (
    SELECT l.*, names,
           (SELECT list(DISTINCT column_name ORDER BY column_name) FROM declared_headers d
            WHERE d.source_name = l.source_name AND NOT list_contains(names, column_name)) AS missing_columns,
           (SELECT min(first_line) FROM sequential_records r
            WHERE is_bad AND r.file_name = l.file_name AND r.modified_at = l.modified_at) AS first_bad
    FROM decoded_lines l LEFT JOIN found USING (file_name, modified_at) WHERE is_header
)
SELECT source_name, file_name, modified_at,
       CASE WHEN text = '' THEN 'no_header' WHEN names IS NULL THEN 'unquoted_header'
            WHEN missing_columns IS NOT NULL THEN 'missing_columns'
            WHEN list_unique(names) < len(names) THEN 'repeated_column'
            WHEN first_bad IS NOT NULL THEN 'bad_record' END AS reason,
       missing_columns, if(reason = 'bad_record', first_bad, NULL) AS bad_line
FROM facts WHERE reason IS NOT NULL
