SELECT * FROM extract_rows
ANTI JOIN quarantined_values USING (table_name, __source_file, __ingested_at, __line_number)
WHERE __data_as_of_date BETWEEN '2026-02-17' AND '2026-03-08' OR table_name = 'bronze_trades'
