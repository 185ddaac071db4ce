WITH typed AS (
    SELECT DISTINCT __source_file, __ingested_at, __line_number, $acct(account_number) AS account_number,
           $int(client_code) AS client_code,
           if(option_approval_level_code IS NULL, 0, $int(option_approval_level_code)) AS option_approval_level_code,
           $status(status) AS status, $bool(is_discretionary) AS is_discretionary,
           status IS NOT NULL AS has_status, is_discretionary IS NOT NULL AS has_flag
    FROM bronze_accounts
)
SELECT * EXCLUDE (has_status, has_flag),
       list_where(['account_number', 'client_code', 'is_discretionary', 'option_approval_level_code', 'status'],
                  [account_number IS NULL, client_code IS NULL, has_flag AND is_discretionary IS NULL,
                   option_approval_level_code IS NULL, has_status AND status IS NULL]) AS failed_columns,
       len(failed_columns) = 0 AS is_accepted
FROM typed
