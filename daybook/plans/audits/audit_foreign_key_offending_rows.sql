WITH typed AS (
    SELECT table_name[8:] || '_snapshot' AS child_model,
           if(table_name LIKE 'bronze_tra%', $mdy(process_date), __data_as_of_date) AS audit_date,
           MAP {'client_code': $int(client_code)::TEXT, 'account_number': $acct(account_number),
                'other_side_account_number': $acct(other_side_account_number), 'cusip': $upper(cusip)} AS pointers,
           {'client_code': if(table_name = 'bronze_accounts', NULL, $int(client_code)),
            'account_number': if(table_name = 'bronze_trades', NULL, $acct(account_number)),
            'cusip': if(table_name = 'bronze_trades', NULL, $upper(cusip)),
            'sequence_number': $int(sequence_number), 'security_class_code': security_class_code,
            'restriction_code': $int(restriction_code), 'trade_number': $int(trade_number),
            'journal_reference_number': journal_reference_number, 'sequencer': $int(sequencer),
            'time_sequencer': $int(time_sequencer)} AS record,
           __source_file, __ingested_at, __line_number
    FROM readable_rows
), kept AS (
    SELECT * FROM typed QUALIFY $newest(child_model, audit_date, record)
)
SELECT missing.* EXCLUDE (orphan_rows), record.*, __source_file, __ingested_at, __line_number
FROM kept JOIN audit_foreign_keys_same_day missing USING (child_model, audit_date)
WHERE pointers[child_column] = key_value
