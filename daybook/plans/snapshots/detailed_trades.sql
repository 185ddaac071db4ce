-- The trades snapshot with the further columns that reports take from the kept rows.
WITH typed AS (
    SELECT $int(trade_number) AS trade_number, $acct(account_number) AS account_number,
           $acct(other_side_account_number) AS other_side_account_number, $upper(cusip) AS cusip,
           $mdy(process_date) AS process_date, $num(quantity) AS quantity, __ingested_at, __data_as_of_date,
           action, reference_number, $int(cancel_number) AS cancel_number, $mdy(cancel_date) AS cancel_date,
           __source_file, __line_number
    FROM readable_rows WHERE table_name = 'bronze_trades'
)
SELECT * EXCLUDE (__source_file, __line_number) FROM typed
WHERE process_date BETWEEN '2026-02-17' AND '2026-03-08'
QUALIFY $newest(trade_number, process_date)
