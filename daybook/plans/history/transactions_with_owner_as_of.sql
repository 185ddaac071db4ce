SELECT process_date, t.account_number, journal_reference_number, cusip, sequencer, time_sequencer, trade_date,
       a.valid_from AS account_valid_from, a.client_code, a.status AS account_status,
       c.valid_from AS client_valid_from, c.ia_code AS client_ia_code, household_id
FROM transactions_snapshot t
LEFT JOIN accounts_history a
       ON a.account_number = t.account_number
              AND trade_date BETWEEN a.valid_from AND coalesce(a.valid_to - 1, 'infinity')
LEFT JOIN clients_history c
       ON c.client_code = a.client_code AND trade_date BETWEEN c.valid_from AND coalesce(c.valid_to - 1, 'infinity')
