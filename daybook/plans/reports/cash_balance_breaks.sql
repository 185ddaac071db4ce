WITH steps AS (
    SELECT account_number, __data_as_of_date AS as_of_date, lag(__data_as_of_date) OVER by_day AS previous_date,
           lag(trade_date_cash_balance) OVER by_day AS previous_balance, trade_date_cash_balance AS current_balance
    FROM accounts_snapshot WHERE account_number IS NOT NULL AND trade_date_cash_balance IS NOT NULL
    WINDOW by_day AS (PARTITION BY account_number ORDER BY __data_as_of_date)
), explained AS (
    SELECT s.*, count(process_date) AS entry_count, coalesce(sum(cash_amount), 0)::DECIMAL(28, 3) AS journal_cash
    FROM steps s LEFT JOIN transactions_snapshot t
      ON t.account_number = s.account_number AND process_date > previous_date AND process_date <= as_of_date
    GROUP BY ALL
)
SELECT *, (current_balance - (previous_balance + journal_cash))::DECIMAL(28, 3) AS difference
FROM explained WHERE difference <> 0
