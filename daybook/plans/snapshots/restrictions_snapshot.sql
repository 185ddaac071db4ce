WITH typed AS (
    SELECT $int(client_code) AS client_code, $acct(account_number) AS account_number, security_class_code,
           $past_mdy(last_date) AS last_date, $int(restriction_code) AS restriction_code,
           MAP {'W': 'Warning', 'E': 'Error'}[COLUMNS('(.*_effect)_code')] AS '\1',
           __ingested_at, __data_as_of_date, __source_file, __line_number
    FROM readable_rows WHERE table_name = 'bronze_restrictions'
)
SELECT * EXCLUDE (__source_file, __line_number) FROM typed
QUALIFY $newest(client_code, account_number, security_class_code, restriction_code, __data_as_of_date)
