SELECT account_number, currency, transaction_code, count(*) FILTER (NOT is_cancelled_effective) AS entries,
       count(*) FILTER (is_cancelled_effective) AS cancelled_entries,
       sum(if(is_cancelled_effective, 0, greatest(cash_amount, 0)))::DECIMAL(28, 3) AS cash_in,
       sum(if(is_cancelled_effective, 0, least(cash_amount, 0)))::DECIMAL(28, 3) AS cash_out,
       max(process_date) FILTER (NOT is_cancelled_effective) AS last_process_date
FROM transactions_effective WHERE year(process_date) >= 2026 GROUP BY ALL
