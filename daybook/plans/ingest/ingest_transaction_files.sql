SELECT file_name AS __source_file, modified_at, first_line AS __line_number,
       f['account_number'] AS account_number, f['cusip'] AS cusip,
       f['journal_reference_number'] AS journal_reference_number, f['sequencer'] AS sequencer,
       f['time_sequencer'] AS time_sequencer, f['transaction_code'] AS transaction_code, f['ia_code'] AS ia_code,
       f['process_date'] AS process_date, f['settlement_date'] AS settlement_date, f['trade_date'] AS trade_date,
       f['description'] AS description, f['currency'] AS currency, f['cash_amount'] AS cash_amount, f['cost'] AS cost,
       f['exchange_rate'] AS exchange_rate, f['int_value'] AS int_value, f['quantity'] AS quantity,
       f['last_time'] AS last_time, f['last_user'] AS last_user, f['statement_code'] AS statement_code,
       f['item_number'] AS item_number, f['sort'] AS sort, f['transaction_cancelled'] AS transaction_cancelled,
       f['unofficial_transaction'] AS unofficial_transaction, data_as_of_date AS __data_as_of_date
FROM loaded_records WHERE source_name = 'transactions'
