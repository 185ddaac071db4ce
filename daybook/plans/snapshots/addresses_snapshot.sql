WITH typed AS (
    SELECT $int(client_code) AS client_code, $int(sequence_number) AS sequence_number,
           $acct(account_number) AS account_number, $bool(is_structured) AS is_structured, $bool(is_civic) AS is_civic,
           unit_number, unit_type, civic_number, street, street_type, direction, city, province, postal_code, country,
           mail_mode, mail_box, mail_id, mail_station, station_name, station_type, COLUMNS('^line_\d$'),
           __ingested_at, __data_as_of_date, __source_file, __line_number
    FROM readable_rows WHERE table_name = 'bronze_addresses'
)
SELECT * EXCLUDE (__source_file, __line_number) FROM typed
QUALIFY $newest(client_code, account_number, sequence_number, __data_as_of_date)
