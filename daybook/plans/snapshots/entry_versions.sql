SELECT $upper(cusip) AS cusip, $acct(account_number) AS account_number, $mdy(process_date) AS process_date,
       $int(sequencer) AS sequencer, $int(time_sequencer) AS time_sequencer, $cur(currency) AS currency,
       $credit(cash_amount) AS cash_amount, $num(exchange_rate) AS exchange_rate, ia_code, description,
       journal_reference_number, $flip(quantity) AS quantity, $mdy(settlement_date) AS settlement_date,
       $mdy(trade_date) AS trade_date, $bool(transaction_cancelled) AS is_cancelled, $num(cost) AS cost,
       $code(transaction_code) AS transaction_code, $label(transaction_code) AS transaction_code_label,
       __ingested_at, __data_as_of_date, __source_file, __line_number
FROM readable_rows WHERE table_name = 'bronze_transactions'
