WITH delivered AS (
    SELECT DISTINCT __source_file, __ingested_at, __line_number, $acct(account_number) AS account,
           coalesce($mdy(process_date), $mdyyyy(process_date)) AS day, journal_reference_number,
           $upper(cusip) AS security, $int(sequencer) AS number, $int(time_sequencer) AS moment
    FROM bronze_transactions WHERE __data_as_of_date BETWEEN '2026-02-17' AND '2026-03-08'
), refused AS (
    SELECT * EXCLUDE (table_name),
           CASE WHEN column_name LIKE '%sequencer' THEN 'integer' WHEN column_name LIKE '%date' THEN 'date'
                WHEN column_name IN ('currency', 'transaction_code') THEN 'string'
                WHEN column_name = 'transaction_cancelled' THEN 'boolean' ELSE 'decimal' END AS target_type,
           CASE target_type WHEN 'date' THEN $mdyyyy(raw_value) IS NOT NULL WHEN 'boolean' THEN $upper(raw_value) = '1'
                WHEN 'string' THEN false ELSE $upper(raw_value) IN ('', 'NULL', 'N/A', 'NA') END AS is_resolved
    FROM strict_cast_rejects SEMI JOIN delivered USING (__source_file, __ingested_at, __line_number)
    WHERE table_name = 'bronze_transactions'
), judged AS (
    SELECT delivered.*, coalesce(bool_and(is_resolved), true) AS is_readable
    FROM delivered LEFT JOIN refused USING (__source_file, __ingested_at, __line_number) GROUP BY ALL
), fates AS (
    SELECT __source_file, __ingested_at, __line_number,
           CASE WHEN NOT is_readable THEN 'QUARANTINED'
                WHEN (day BETWEEN '2026-02-17' AND '2026-03-08') IS NOT TRUE THEN 'DROPPED'
                WHEN $newest(is_readable, day, account, journal_reference_number, security, number, moment)
                THEN 'PUBLISHED' ELSE 'SUPERSEDED' END AS row_outcome
    FROM judged
)
SELECT * FROM refused JOIN fates USING (__source_file, __ingested_at, __line_number)
