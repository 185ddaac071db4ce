WITH keyed AS (
    SELECT table_name, __source_file, __ingested_at, CASE table_name[8:]
        WHEN 'accounts' THEN [$acct(account_number)]
        WHEN 'addresses' THEN [$int(client_code)::TEXT, $acct(account_number), $int(sequence_number)::TEXT]
        WHEN 'associated_parties' THEN [$int(client_code)::TEXT, $int(sequence_number)::TEXT]
        WHEN 'restrictions'
            THEN [$int(client_code)::TEXT, $acct(account_number), security_class_code, $int(restriction_code)::TEXT]
        WHEN 'securities' THEN [$upper(cusip)]
        WHEN 'positions' THEN [$acct(account_number), $upper(cusip)]
        WHEN 'trades' THEN [$int(trade_number)::TEXT, $mdy(process_date)::TEXT]
        WHEN 'transactions' THEN [$mdy(process_date)::TEXT, $acct(account_number), journal_reference_number,
                                  $upper(cusip), $int(sequencer)::TEXT, $int(time_sequencer)::TEXT]
        ELSE [$int(client_code)::TEXT] END AS key
    FROM extract_rows
)
SELECT table_name, __source_file, __ingested_at, count(*) AS row_count, count(*) - count(key[1]) AS null_key_rows,
       count(key[1]) FILTER (copy_no = 2) AS repeated_keys, count(key[1]) FILTER (copy_no > 1) AS surplus_rows
FROM (SELECT *, row_number() OVER (PARTITION BY table_name, __source_file, __ingested_at, key) AS copy_no FROM keyed)
GROUP BY ALL
