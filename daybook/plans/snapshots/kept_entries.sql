SELECT * FROM entry_versions
WHERE process_date BETWEEN '2026-02-17' AND '2026-03-08'
QUALIFY $newest(process_date, account_number, journal_reference_number, cusip, sequencer, time_sequencer)
