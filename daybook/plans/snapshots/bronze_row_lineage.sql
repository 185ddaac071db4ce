WITH classed AS (
    SELECT __source_file, __ingested_at,
           CASE WHEN (__data_as_of_date BETWEEN '2026-02-17' AND '2026-03-08') IS NOT TRUE THEN 'as_of'
                WHEN (__source_file, __ingested_at, __line_number) IN (
                    SELECT (__source_file, __ingested_at, __line_number) FROM quarantined_values
                    WHERE table_name = 'bronze_transactions') THEN 'bad'
                WHEN ($mdy(process_date) BETWEEN '2026-02-17' AND '2026-03-08') IS NOT TRUE THEN 'process'
                ELSE 'good' END AS class
    FROM bronze_transactions
)
SELECT __source_file, __ingested_at, count(*) AS rows_loaded, count(*) FILTER (class = 'as_of') AS rows_outside_as_of,
       count(*) FILTER (class = 'bad') AS rows_quarantined, count(*) FILTER (class = 'process') AS rows_outside_process,
       coalesce(max(kept), 0) AS rows_published, count(*) FILTER (class = 'good') - rows_published AS rows_superseded
FROM classed
LEFT JOIN (SELECT __source_file, __ingested_at, count(*) AS kept FROM kept_entries GROUP BY ALL)
     USING (__source_file, __ingested_at)
GROUP BY __source_file, __ingested_at
