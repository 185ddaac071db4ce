WITH sizes(candidate, size) AS (
    SELECT unnest(['reference', 'reference_account_day', 'reference_account_day_sequencer', 'row_id',
           'cancel_match_key']), 0
    UNION ALL SELECT 'reference', count(*) FROM transactions_enriched GROUP BY journal_reference_number
    UNION ALL SELECT 'reference_account_day', count(*) FROM transactions_enriched
              GROUP BY journal_reference_number, account_number, process_date
    UNION ALL SELECT 'reference_account_day_sequencer', count(*) FROM transactions_enriched
              GROUP BY journal_reference_number, account_number, process_date, sequencer
    UNION ALL SELECT 'row_id', count(*) FROM transactions_enriched GROUP BY row_id
    UNION ALL SELECT 'cancel_match_key', count(*) FROM transactions_enriched GROUP BY cancel_match_key
)
SELECT candidate, sum(size)::BIGINT AS total_rows, count(*) FILTER (size > 0) AS distinct_keys,
       count(*) FILTER (size > 1) AS repeated_keys, max(size) AS largest_group, repeated_keys = 0 AS is_unique
FROM sizes GROUP BY candidate
