SELECT * FROM accounts_snapshot
WHERE regexp_matches(account_number, '^0') AND NOT regexp_matches(account_number, '^09[13]')
  AND status = 'ACTIVE' AND account_type_code <> 1
