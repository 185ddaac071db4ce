SELECT day AS audit_date, account_number, a.client_code, a.valid_from, a.valid_to
FROM period_days
JOIN accounts_history a ON day BETWEEN a.valid_from AND coalesce(a.valid_to - 1, 'infinity')
ANTI JOIN clients_history c
       ON c.client_code = a.client_code AND day BETWEEN c.valid_from AND coalesce(c.valid_to - 1, 'infinity')
WHERE a.client_code IS NOT NULL
