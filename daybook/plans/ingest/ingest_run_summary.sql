WITH due AS (
    SELECT unnest((SELECT list(DISTINCT source_name) FROM declared_headers)) AS source_name,
           day AS file_date, is_business_day
    FROM all_days
    WHERE day IN (SELECT file_date FROM discover_source_files)
       OR is_business_day AND day BETWEEN (SELECT min(file_date) FROM discover_source_files)
                                      AND (SELECT max(file_date) FROM discover_source_files)
)
SELECT due.source_name, due.file_date, count(f.file_name) AS files_found, count(l.file_name) AS files_loaded,
       files_found - files_loaded AS files_rejected, coalesce(sum(l.rows_loaded), 0)::BIGINT AS rows_loaded,
       CASE WHEN files_found = 0 THEN if(is_business_day, 'MISSING', 'NOT_DUE') WHEN files_loaded = 0 THEN 'FAILED'
            WHEN files_loaded > 1 THEN 'DUPLICATE' ELSE 'OK' END AS status
FROM due
LEFT JOIN discover_source_files f USING (source_name, file_date)
LEFT JOIN ingest_landing_files l ON l.file_name = f.file_name AND l.modified_at = f.modified_at
GROUP BY due.source_name, due.file_date, is_business_day
