WITH traded AS (
    SELECT {process_date: process_date, account_number: account_number, cusip: cusip,
           reference_number: reference_number}
               AS key, count(*) AS n, sum(abs(quantity)) AS quantity
    FROM detailed_trades GROUP BY key
), booked AS (
    SELECT {process_date: process_date, account_number: account_number, cusip: cusip,
            reference_number: journal_reference_number} AS key, count(*) AS n, sum(abs(quantity)) AS quantity
    FROM transactions_snapshot WHERE transaction_code IN ('BUY', 'SEL', 'XBY', 'XSL') GROUP BY key
)
SELECT unnest(coalesce(t.key, b.key)), coalesce(t.n, 0) AS trade_rows, coalesce(b.n, 0) AS journal_rows,
       coalesce(t.quantity, 0)::DECIMAL(28, 3) AS trade_quantity,
       coalesce(b.quantity, 0)::DECIMAL(28, 3) AS journal_quantity,
       CASE WHEN b.n IS NULL THEN 'NO_JOURNAL' WHEN t.n IS NULL THEN 'NO_TRADE' ELSE 'QUANTITY' END AS break_type
FROM traded t FULL JOIN booked b ON t.key IS NOT DISTINCT FROM b.key
WHERE t.n IS NULL OR b.n IS NULL OR coalesce(t.quantity, 0) <> coalesce(b.quantity, 0)
