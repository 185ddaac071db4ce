WITH quotes AS (
    SELECT $mdy(f['date']) AS day, f['time'] AS time, $cur(f['buy_currency']) AS bought,
           $rate(f['exchange_rate']) AS quoted
    FROM loaded_records
    WHERE source_name = 'exchange_rates' AND $cur(f['sell_currency']) = 'CAD' AND time IS NOT NULL AND quoted > 0
), rates AS (
    SELECT currency, process_date, quoted, day
    FROM (SELECT DISTINCT currency, process_date FROM transactions_snapshot)
    JOIN quotes ON bought = currency AND bought <> 'UNKNOWN' AND day <= process_date
    QUALIFY row_number() OVER (PARTITION BY currency, process_date ORDER BY day DESC, time DESC, quoted DESC) = 1
)
SELECT process_date, account_number, journal_reference_number, cusip, sequencer, time_sequencer, currency, cash_amount,
       if(currency = 'CAD', 1, quoted) AS rate, if(currency = 'CAD', process_date, day) AS rate_date,
       round(cash_amount::DECIMAL(38, 3) * rate, 3)::DECIMAL(38, 3) AS cash_cad
FROM transactions_snapshot LEFT JOIN rates USING (currency, process_date)
