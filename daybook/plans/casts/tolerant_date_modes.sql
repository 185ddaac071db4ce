WITH texts AS (
    SELECT unnest([f['date_requested'], f['date_received'], f['date_approved']]) AS raw_text
    FROM loaded_records WHERE source_name = 'documents'
)
SELECT raw_text, count(*) AS occurrences, $loose_pivot(raw_text) AS pivot_date, $loose(raw_text) AS past_date,
       $loose_future(raw_text) AS future_date
FROM texts WHERE raw_text IS NOT NULL GROUP BY raw_text
