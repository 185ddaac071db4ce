SELECT $acct(account_number) AS account_number, $upper(cusip) AS cusip, $minus(current_quantity) AS current_quantity,
       $minus(safekeeping_quantity) AS safekeeping_quantity, $minus(segregated_quantity) AS segregated_quantity,
       $minus(pending_quantity) AS pending_quantity, $minus(client_name_quantity) AS client_name_quantity,
       $minus(memo_quantity) AS memo_quantity, $credit(cost) AS cost,
       __ingested_at, __data_as_of_date, __source_file, __line_number
FROM readable_rows WHERE table_name = 'bronze_positions'
