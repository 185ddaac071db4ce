WITH appended_lines AS (
    SELECT DISTINCT __line_number FROM journal_with_deliveries WHERE __line_number % 2 = 1
), origins AS (
    SELECT (process_date, account_number, journal_reference_number, cusip, sequencer, time_sequencer) AS entry,
           __line_number IN (SELECT * FROM appended_lines) AS is_appended
    FROM kept_entries
)
SELECT process_date, currency, cancellation_recon_status, count(*) AS entries,
       count(*) FILTER (is_appended) AS appended_entries, count(*) FILTER (is_cancelled_effective) AS cancelled_entries,
       coalesce(sum(cash_amount) FILTER (NOT is_cancelled_effective), 0)::DECIMAL(28, 3) AS net_cash
FROM transactions_effective
JOIN origins
  ON entry IS NOT DISTINCT FROM (process_date, account_number, journal_reference_number, cusip, sequencer,
         time_sequencer)
GROUP BY ALL
