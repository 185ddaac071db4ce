WITH keyed AS (
    SELECT table_name, __data_as_of_date, __ingested_at, __source_file, __line_number,
           struct_pack(*COLUMNS('^[a-z]')) AS content,
           CASE WHEN table_name = 'bronze_accounts' THEN [$acct(account_number)]
                WHEN table_name = 'bronze_securities' THEN [$upper(cusip)]
                ELSE [$int(client_code)::TEXT, $acct(account_number), $int(sequence_number)::TEXT, $upper(cusip),
                      security_class_code, $int(restriction_code)::TEXT] END AS key
    FROM extract_rows WHERE table_name NOT IN ('bronze_trades', 'bronze_transactions')
), days AS (
    SELECT table_name, __data_as_of_date, min(__ingested_at) AS first_load, max(__ingested_at) AS last_load
    FROM keyed GROUP BY ALL HAVING first_load < last_load
), records AS (
    SELECT days.*, key, bool_or(__ingested_at = first_load) AS was_there,
           bool_or(__ingested_at = last_load) AS is_there,
           count(DISTINCT content) AS spellings
    FROM (SELECT * FROM keyed QUALIFY $newest(table_name, __data_as_of_date, __ingested_at, key))
    JOIN days USING (table_name, __data_as_of_date)
    WHERE __ingested_at IN (first_load, last_load) GROUP BY ALL
)
SELECT table_name, __data_as_of_date, first_load, last_load, count(*) FILTER (NOT was_there) AS added,
       count(*) FILTER (NOT is_there) AS omitted, count(*) FILTER (spellings = 2) AS corrected,
       count(*) FILTER (was_there AND is_there AND spellings = 1) AS unchanged
FROM records GROUP BY ALL
