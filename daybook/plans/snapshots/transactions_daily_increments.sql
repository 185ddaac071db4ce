WITH counted AS (
    SELECT day,
           (SELECT count(*) FROM bronze_transactions WHERE __data_as_of_date = day) AS loaded,
           (SELECT count(*) FROM entry_versions WHERE __data_as_of_date = day) AS readable,
           (SELECT count(*) FROM entry_versions WHERE __data_as_of_date = day AND process_date = day) AS on_day,
           (SELECT count(DISTINCT (account_number, journal_reference_number, cusip, sequencer, time_sequencer))
            FROM entry_versions WHERE __data_as_of_date = day AND process_date = day) AS kept,
           (SELECT count(*) FROM transactions_snapshot WHERE process_date = day) AS complete
    FROM period_days
)
SELECT day AS run_date, loaded AS rows_read, loaded - readable AS rows_quarantined, readable - on_day AS rows_off_day,
       kept AS rows_stored, complete - kept AS rows_missed
FROM counted
