-- stands in for bronze_transactions
-- Line numbers are doubled, plus one for rows from files: that marks them and lets them win a tie.
SELECT * REPLACE (__line_number * 2 AS __line_number) FROM bronze_transactions
UNION ALL BY NAME
SELECT * EXCLUDE (modified_at) REPLACE (__line_number * 2 + 1 AS __line_number), modified_at AS __ingested_at
FROM ingest_transaction_files
