-- Each loadable record with its fields in a map by column name.
SELECT r.source_name, file_name, modified_at, first_line, data_as_of_date, map(names, fields) AS f
FROM stitch_logical_records r
JOIN discover_source_files USING (file_name, modified_at)
JOIN (SELECT file_name, modified_at, list(column_name ORDER BY header_position) AS names
      FROM header_column_mapping GROUP BY ALL) USING (file_name, modified_at)
