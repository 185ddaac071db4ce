WITH bad AS (
    SELECT table_name, __source_file, __ingested_at, __line_number, list(column_name) AS names
    FROM quarantined_values GROUP BY ALL
), days AS (
    SELECT table_name[8:] || '_snapshot' AS model, __data_as_of_date AS as_of_date, count(*) AS rows_read,
           count(names) AS bad_rows, list_sort(list_distinct(flatten(list(names)))) AS bad_columns
    FROM extract_rows LEFT JOIN bad USING (table_name, __source_file, __ingested_at, __line_number)
    WHERE table_name NOT IN ('bronze_trades', 'bronze_transactions') AND as_of_date IN (SELECT day FROM period_days)
    GROUP BY ALL
)
SELECT days.*, if(bad_rows > 0, 'FAILED', 'PUBLISHED') AS status, if(bad_rows > 0, 0, kept) AS rows_published
FROM days LEFT JOIN (SELECT model, day AS as_of_date, count(*) AS kept FROM snapshot_rows GROUP BY ALL)
     USING (model, as_of_date)
