WITH typed AS (
    SELECT $int(client_code) AS client_code, $int(sequence_number) AS sequence_number, title,
           $int(address_number) AS address_number, first_name, last_name, citizenship, residence_code, recipient_code,
           uci, $num(uci_percentage) AS uci_percentage, $past_mdyyyy(birth_date) AS birth_date, sin, ssn,
           foreign_taxpayer_id, us_taxpayer_id_type, $bool(w9_on_file) AS has_w9_on_file,
           $past_mdy(w9_date_received) AS w9_received_date, $upper(limitation_of_benefits) AS limitation_of_benefits,
           $status(record_status) AS status, __ingested_at, __data_as_of_date, __source_file, __line_number
    FROM readable_rows WHERE table_name = 'bronze_associated_parties'
)
SELECT * EXCLUDE (__source_file, __line_number) FROM typed
QUALIFY $newest(client_code, sequence_number, __data_as_of_date)
