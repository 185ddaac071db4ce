WITH insiders AS (
    SELECT data_as_of_date AS list_date, $int(f['client_code']) AS client_code, $upper(f['cusip']) AS cusip,
           f['relationship_code'] AS relationship
    FROM loaded_records WHERE source_name = 'insider_records'
), trades AS (
    SELECT trade_number, process_date, t.account_number, client_code, cusip, quantity,
           (SELECT max(list_date) FROM insiders WHERE list_date <= process_date) AS list_date
    FROM trades_snapshot t
    JOIN accounts_snapshot a ON a.account_number = t.account_number AND a.__data_as_of_date = process_date
)
SELECT trades.*, list_sort(list_distinct(list(relationship))) AS relationship_codes
FROM trades JOIN insiders USING (list_date, client_code, cusip) GROUP BY ALL
