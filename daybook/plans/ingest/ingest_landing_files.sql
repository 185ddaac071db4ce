SELECT f.source_name, file_name, modified_at, size_bytes, data_as_of_date, count(record_no) AS rows_loaded,
       'bronze.' || f.source_name AS target_table
FROM discover_source_files f
ANTI JOIN ingest_file_rejects USING (file_name, modified_at)
LEFT JOIN stitch_logical_records USING (file_name, modified_at)
GROUP BY ALL
